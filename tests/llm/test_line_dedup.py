import random

import pytest

from ratewood.llm import line_dedup, queries
from ratewood.llm.line_dedup import (
    choose_blocks_per_key,
    near_fingerprints,
    remove_repeated_lines,
    similar,
    with_simhash,
)
from ratewood.workspace import create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    make_fingerprint_clusters,
    documents,
    generate_text,
)


def collect_texts(df):
    return {doc_id: row.text for doc_id, row in collect_by_id(df).items()}


def test_simhash_matches_brute_force_for_every_counter_width(spark):
    word_lists = [
        generate_text(n, n).split() for n in (1, 2, 127, 128, 255, 32_767, 32_768)
    ]
    word_lists += [["same"] * n for n in (127, 128, 32_767, 32_768)]
    words_df = create_local_df(
        spark, enumerate(word_lists), "no int, words array<string>"
    )
    hashed_df = words_df.selectExpr(
        "no", "transform(words, word -> xxhash64(word)) AS hashes"
    )
    actual = sorted(with_simhash(hashed_df).collect())
    assert [value % (1 << 64) for _, value in actual] == list(
        map(brute_force.simhash, word_lists)
    )
    assert with_simhash(
        spark.sql("SELECT 0, slice(array(1L), 1, 0) hashes")
    ).first() == (0, None)


@pytest.mark.parametrize("key_blocks", [1, 2, 3])
def test_pigeonhole_blocking_finds_all_pairs(spark, key_blocks):
    fingerprints_df, fingerprints = make_fingerprint_clusters(spark)
    expected = sorted(
        tuple(sorted(pair))
        for pair in brute_force.find_near_duplicate_pairs(fingerprints, 3)
    )
    assert (
        sorted(near_fingerprints(fingerprints_df, 3, key_blocks).collect()) == expected
    )


@pytest.mark.parametrize("n_lines", [0, 10**6, 10**9, 10**12])
def test_join_key_width_scales_with_corpus_size(n_lines):
    n_blocks = choose_blocks_per_key(n_lines, 3)
    assert 2 ** (64 * n_blocks / (n_blocks + 3)) > n_lines and n_blocks <= 6


@pytest.mark.parametrize("bounded_length", [0, 30])
def test_similarity_fast_paths_match_edit_distance(spark, monkeypatch, bounded_length):
    monkeypatch.setattr(line_dedup, "_BOUNDED_LENGTH", bounded_length)
    rng, pairs = random.Random(0), []
    for i in range(400):
        a = generate_text(i, rng.randint(1, 10), ["é", "ab", "語"]).split()
        b = [
            new
            for old in a
            for new in rng.choice([[old]] * 8 + [[], [old, "x"], [old[1:]]])
        ]
        pairs.append((" ".join(a), " ".join(b) or "x"))
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    results = pairs_df.select("a", "b", similar("a", "b", 0.8)).collect()
    for a, b, is_similar in results:
        assert is_similar == (
            5 * brute_force.edit_distance(a, b) <= max(len(a), len(b))
        )
        shorter, longer = sorted((a, b), key=len)
        assert is_similar == brute_force.is_within_edit_distance(
            longer, shorter, len(longer) // 5
        )
    assert 0.2 < sum(row[2] for row in results) / len(pairs) < 0.9


def test_keeps_first_occurrence_verbatim(spark):
    texts = [
        "All rights reserved.\n\n---\nOwn\nown!",
        "---\n\n ALL rights, reserved\r\nNew",
        "OWN",
    ]
    actual = collect_by_id(
        remove_repeated_lines(documents(spark, [*texts, None]), count_as="n")
    )
    assert [(actual[i].text, actual[i].n) for i in range(4)] == [
        ("All rights reserved.\n\n---\nOwn", 1),
        ("---\n\nNew", 1),
        ("", 1),
        (None, 0),
    ]


def test_chained_edits_and_reordered_words_match_brute_force(spark):
    """Lines with reordered words share a fingerprint, so only edit distance decides if they match."""
    rng, lines = random.Random(1), []
    for seed in range(3):
        words = generate_text(seed, 24, ["a", "be", "do", "u"]).split()
        for _ in range(14):
            a, b = rng.sample(range(24), 2)
            words[a], words[b] = words[b], words[a]
            words[0] += "s" * (rng.random() < 0.3)
            if rng.random() < 0.1:
                rng.shuffle(words)
            lines.append(" ".join(words))
    rng.shuffle(lines)
    texts = ["\n".join(lines[i::10]) for i in range(10)]

    actual = collect_texts(
        remove_repeated_lines(documents(spark, texts), max_distance=6)
    )

    assert actual == brute_force.deduplicate_lines(dict(enumerate(texts)))
    assert 3 < sum(len(text.splitlines()) for text in actual.values()) < len(lines) / 2


def test_finds_near_duplicates_with_distant_fingerprints_at_every_length(spark):
    # The lines and their typos are synthetic.
    rng, lines = random.Random(2), []
    for i in range(240):
        words = generate_text(i, [1, 2, 3, 4, 7, 12, 25, 60][i % 8]).split()
        lines.append(" ".join(words))
        for pos in rng.sample(range(len(words)), max(len(words) // 5, 1)):
            words[pos] = rng.choice(
                [generate_text(1000 + i + pos, 1), words[pos][1:], f"語{words[pos]}"]
            )
        lines.append(" ".join(words))

    actual = collect_texts(remove_repeated_lines(documents(spark, lines)))

    assert actual == brute_force.deduplicate_lines(dict(enumerate(lines)))
    assert 180 < list(actual.values()).count("") < 240


def test_query_matches_brute_force(spark, small_data):
    texts = collect_texts(queries.read(spark, small_data, "documents"))
    actual = collect_texts(queries.deduplicated_lines(spark, small_data))
    assert actual == brute_force.deduplicate_lines(texts) != texts
