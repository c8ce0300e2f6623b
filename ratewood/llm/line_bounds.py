"""Prune line pairs with a lower bound on edit distance that is much cheaper than the exact value.

One line is split into *blocks* of a few characters. The edits that transform it into the other line
map each block to a substring of that line, at an offset limited by the edit budget. The sum of each
block's minimum edit distance to any such substring is therefore a lower bound on the total. This
rejects lines that share one passage and little else, which pass the seed and sketch filters.

Matching is bit-parallel: a block is tested at many positions at once, one per bit of a long (after
Wu and Manber, 1992). Lines are encoded as *bit planes*, each holding the same bit of every
character in a window. Characters that match on those bits are treated as equal, which can only
lower the bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK_CHARS = 12
_WINDOW_CHARS = 4 * _BLOCK_CHARS

# Preceding characters fill the rest of a window's long, to cover matches that start before it.
_OVERLAP_CHARS = 64 - _WINDOW_CHARS

_BIT_PLANE_COLUMNS = [f"plane{bit}" for bit in range(5)]

# The edit count of each block is capped at this value.
_MAX_COUNTED_EDITS = 7
_BLOCKS_PER_LONG = 64 // _MAX_COUNTED_EDITS


def compute_bit_planes(lines: DataFrame) -> DataFrame:
    """Return the length ``n`` and per-window bit ``planes`` of each ``digest``'s ``wording``."""
    plane_aggs = (
        f"bit_or(shiftleft(shiftright(code, {bit}) & 1L, at)) AS {name}"
        for bit, name in enumerate(_BIT_PLANE_COLUMNS)
    )
    windows = f"regexp_extract_all(wording, '.{{1,{_WINDOW_CHARS}}}', 0)"
    indexed_planes = (
        f"struct(stretch, struct({', '.join(_BIT_PLANE_COLUMNS)}) AS planes)"
    )
    line_aggs = (
        "int(sum(n)) AS n",
        f"sort_array(collect_list({indexed_planes})).planes AS planes",
    )
    return (
        lines.selectExpr("digest", f"posexplode({windows}) AS (stretch, letters)")
        .selectExpr("*", "posexplode(split(letters, '')) AS (at, letter)")
        .selectExpr("*", "ascii(letter) AS code")
        .groupBy("digest", "stretch")
        .agg(F.count("*").alias("n"), *map(F.expr, plane_aggs))
        .groupBy("digest")
        .agg(*map(F.expr, line_aggs))
    )


def filter_by_edit_lower_bound(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``keys`` of pairs whose edit distance lower bound is at most ``allowed``.

    The result may contain false positives, but there are no false negatives.

    Args:
        pairs: Must also have the line lengths ``a_n``, ``b_n`` and ``a_planes``, ``b_planes``.
        keys: The columns that identify a pair.
    """
    required_savings = (
        f"{_MAX_COUNTED_EDITS} * (a_n DIV {_BLOCK_CHARS}) - allowed AS to_spare"
    )
    # Set one bit per edit count at which the block matches. The popcount is then the number of
    # edits saved relative to the cap.
    match_bits = " | ".join(
        f"if(~{_mismatch_mask_sql(_BLOCK_CHARS, edits)} & ends = 0, 0L, {1 << edits}L)"
        for edits in range(_MAX_COUNTED_EDITS)
    )
    flags = f"shiftleft({match_bits}, block % {_BLOCKS_PER_LONG} * {_MAX_COUNTED_EDITS}) AS flags"
    return (
        _with_mismatch_masks(
            _pair_blocks_with_windows(pairs.selectExpr("*", required_savings))
        )
        .selectExpr(*keys, "to_spare", f"block DIV {_BLOCKS_PER_LONG} AS part", flags)
        .groupBy(*keys, "to_spare", "part")
        .agg(F.expr("bit_count(bit_or(flags)) AS spared"))
        .groupBy(*keys, "to_spare")
        .agg(F.sum("spared").alias("spared"))
        .filter("spared >= to_spare")
        .select(*keys)
    )


def _pair_blocks_with_windows(pairs: DataFrame) -> DataFrame:
    """Pair each ``block`` of the first line with each window of the second in which it may end.

    ``ends`` is a bitmask of the valid end positions, and ``unlike<n>`` is a bitmask of the
    positions that differ from the block's nth character.
    """
    block_indices = f"sequence(0, greatest(int(a_n DIV {_BLOCK_CHARS}) - 1, 0))"
    end_offsets = (
        f"{_BLOCK_CHARS} + int((b_n - a_n - allowed) DIV 2) AS soonest",
        f"{_BLOCK_CHARS} + int((b_n - a_n + allowed) DIV 2) AS latest",
    )
    position_exprs = (
        "greatest(at + soonest, 0) AS low",
        "least(at + latest, b_n) AS high",
        f"get(a_planes, int(at DIV {_WINDOW_CHARS})) AS home",
        f"at % {_WINDOW_CHARS} AS skipped",
    )
    block_planes = (
        f"coalesce(shiftright(home.{name}, skipped), 0L) AS a_{name}"
        for name in _BIT_PLANE_COLUMNS
    )
    window_indices = (
        f"sequence(int(low DIV {_WINDOW_CHARS}), int(high DIV {_WINDOW_CHARS}))"
    )
    adjacent_windows = (
        "get(b_planes, stretch) AS here",
        "get(b_planes, stretch - 1) AS before",
    )
    window_planes = (
        f"""coalesce(shiftleft(here.{name}, {_OVERLAP_CHARS}), 0L)
            | coalesce(shiftright(before.{name}, {_WINDOW_CHARS - _OVERLAP_CHARS}), 0L) AS b_{name}"""
        for name in _BIT_PLANE_COLUMNS
    )
    end_mask = f"""shiftleft({-1 << _OVERLAP_CHARS}L, greatest(low - start, 0))
        & ~shiftleft({-2 << _OVERLAP_CHARS}L, least(high - start, {_WINDOW_CHARS - 1}))"""
    char_mismatch_masks = (
        " | ".join(
            f"(b_{name} ^ (a_{name} << {64 - n} >> 63))" for name in _BIT_PLANE_COLUMNS
        )
        + f" AS unlike{n}"
        for n in range(1, _BLOCK_CHARS + 1)
    )
    return (
        pairs.selectExpr("*", *end_offsets)
        .selectExpr("*", f"explode({block_indices}) AS block")
        .selectExpr("*", f"{_BLOCK_CHARS} * block AS at")
        .selectExpr("*", *position_exprs)
        .selectExpr("*", *block_planes)
        .selectExpr("*", f"explode({window_indices}) AS stretch")
        .selectExpr("*", *adjacent_windows, f"{_WINDOW_CHARS} * stretch AS start")
        .selectExpr("*", *window_planes, f"{end_mask} AS ends")
        .transform(_split_codegen_method)
        .selectExpr("*", *char_mismatch_masks)
        .transform(_split_codegen_method)
    )


def _split_codegen_method(rows: DataFrame) -> DataFrame:
    """Split Spark's generated code with a no-op explode, as the JIT only compiles short methods."""
    return rows.withColumn("block", F.explode(F.array("block")))


def _mismatch_mask_sql(n_chars: int, edits: int) -> str:
    """Return SQL for the mask of end positions where a block prefix needs more than ``edits``."""
    return f"fails{n_chars}_{edits}" if edits < n_chars else "0L"


def _with_mismatch_masks(rows: DataFrame) -> DataFrame:
    """Add the columns referenced by `_mismatch_mask_sql`, in dependency order."""

    def build_mask_expr(n: int, edits: int) -> str:
        no_edit = f"({_mismatch_mask_sql(n - 1, edits)} | unlike{n})"
        if not edits:
            return f"shiftleft({no_edit}, 1) AS {_mismatch_mask_sql(n, edits)}"
        substitution = _mismatch_mask_sql(n - 1, edits - 1)
        insertion = _mismatch_mask_sql(n, edits - 1)
        return f"shiftleft({no_edit} & {substitution} & {insertion}, 1) & {substitution} AS {_mismatch_mask_sql(n, edits)}"

    for diagonal in range(1, _BLOCK_CHARS + _MAX_COUNTED_EDITS):
        edit_counts = (
            edits
            for edits in range(_MAX_COUNTED_EDITS)
            if edits < diagonal - edits <= _BLOCK_CHARS
        )
        rows = rows.selectExpr(
            "*", *(build_mask_expr(diagonal - edits, edits) for edits in edit_counts)
        )
    return rows
