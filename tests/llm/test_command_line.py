import os

import pytest
from pyspark.errors import AnalysisException

from ratewood.llm import queries
from ratewood.llm.__main__ import main
from tests.llm.support import documents


def test_pipeline_runs_end_to_end_and_rejects_existing_output(spark, tmp_path):
    def run_job(job, source, output, *options):
        main(
            [
                job,
                f"--input={tmp_path / source}",
                f"--output={tmp_path / output}",
                *options,
            ]
        )
        return spark.read.parquet(str(tmp_path / output)).collect()

    docs_df = documents(
        spark, ["a b c", "A B C", "d e f", "g"], source=["web", "web", "books", "x"]
    )
    docs_df.write.parquet(str(tmp_path / "raw"))
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)

    deduplicated = run_job("exact-copies", "raw", "distinct", "--keep=largest")
    mixed = run_job(
        "mix", "distinct", "mixed", "--weights=web=2,books=1", "--budget=1.3"
    )
    packed = run_job(
        "pack",
        "mixed",
        "ids",
        "--tokenizer-file",
        tokenizer_path,
        "--end-id=1",
        "--window=8",
    )

    assert sorted(row.doc_id for row in deduplicated) == [1, 2, 3]
    assert sorted(row.doc_id for row in mixed) == [1, 1, 2]
    assert sorted(row.n_tokens for row in packed) == [4, 8]
    with pytest.raises(AnalysisException, match="already exists"):
        run_job("exact-copies", "raw", "distinct")
