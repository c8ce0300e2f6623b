"""Naive reference implementations of the corpus operators, based on their definitions."""

import re
import string
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import combinations, groupby

import regex
import xxhash

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def remove_repeated_spans(texts, window):
    """Return the removed spans and the remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    offset_ranges = [range(len(text) - window + 1) for text in texts]
    window_counts = Counter(
        text[i : i + window]
        for text, offsets in zip(texts, offset_ranges)
        for i in offsets
    )
    results = []
    for text, offsets in zip(texts, offset_ranges):
        removal_mask = bytearray(len(text))
        for i in offsets:
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def simhash(features):
    hashes = [
        f"{xxhash.xxh64_intdigest(feature.encode(), 42):064b}" for feature in features
    ]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int(bits or "0", 2)


def document_fingerprint(text, shingle_size=4):
    words = split_words(lowercase_ascii(text))
    offsets = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return simhash(" ".join(words[i : i + shingle_size]) for i in offsets)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_near_duplicate_pairs(fingerprints, max_distance):
    """Return the key pairs whose fingerprints have a Hamming distance of at most ``max_distance``."""
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def is_within_edit_distance(longer, shorter, max_distance):
    """Check that `edit_distance` is at most ``max_distance`` with Myers' bit-parallel algorithm."""
    char_masks = _build_char_bitmasks(longer)
    length_diff = len(longer) - len(shorter)
    all_ones = (1 << len(longer)) - 1
    v_pos, v_neg, distance = all_ones, 0, length_diff
    for row, char in enumerate(shorter, length_diff):
        if distance > max_distance:
            break
        match_mask = char_masks.get(char, 0) | v_neg
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & all_ones
        v_neg = h_pos & diag_zero & all_ones
        distance += not diag_zero >> row & 1
    return distance <= max_distance


@lru_cache(1)
def _build_char_bitmasks(text):
    return {
        char: sum(1 << i for i, other in enumerate(text) if other == char)
        for char in set(text)
    }


def deduplicate_lines(texts, min_similarity=0.8):
    """Return texts by ID, keeping only the first line of each near-duplicate cluster.

    Lines are clustered by pairwise edit distance alone.
    """

    def normalize(line):
        return " ".join(regex.findall(r"[\p{L}\p{Nd}\p{M}]+", line.lower()))

    normalized_lines = {
        normalize(line) for text in texts.values() for line in (text or "").split("\n")
    }
    normalized_lines = sorted(normalized_lines - {""}, key=len, reverse=True)
    edges = [
        (a, b)
        for a, b in combinations(normalized_lines, 2)
        if is_within_edit_distance(a, b, int((1 - min_similarity) * len(a) + 1e-9))
    ]
    cluster_by_line = components(normalized_lines, edges)
    seen_clusters = set()
    deduplicated = {}
    for doc_id, text in sorted(texts.items()):
        lines = []
        for line in (text or "").split("\n"):
            cluster = cluster_by_line.get(normalize(line))
            if cluster is None or cluster not in seen_clusters:
                lines.append(line)
                seen_clusters.add(cluster)
        deduplicated[doc_id] = None if text is None else "\n".join(lines)
    return deduplicated


def compute_text_stats(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_offsets = defaultdict(list)
    for i in range(len(words) - 2):
        trigram_offsets[tuple(words[i : i + 3])].append(i)
    repeated_offsets = [
        i for offsets in trigram_offsets.values() if len(offsets) > 1 for i in offsets
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({i + step for i in repeated_offsets for step in range(3)}),
    )


def compute_source_targets(sizes, weights, budget, max_epochs):
    capped_targets = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        total_weight = sum(uncapped_weights.values()) or 1
        targets = {
            source: remaining_budget * weight / total_weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in targets
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def deficit_round_robin(lengths, quanta, cost):
    """Return the queue index of each token in sequential deficit round robin order."""
    remaining = list(lengths)
    deficits = [0] * len(lengths)
    schedule = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= cost:
                schedule.append(queue)
                remaining[queue] -= 1
                deficits[queue] -= cost
    return schedule


def group_rows(rows, group_key, sort_key):
    """Group rows by ``group_key`` into lists ordered by ``sort_key``."""
    sorted_rows = sorted(rows, key=lambda row: (group_key(row), sort_key(row)))
    return {key: list(group) for key, group in groupby(sorted_rows, group_key)}
