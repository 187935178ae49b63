"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.llm import edit_distance, fuzzy_lines, line_grams, simhash, storage, texts
from tests.llm import samples
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.llm.test_texts import word_hash
from tests.support.compare import assert_same_rows


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def normalise_line(line):
    return " ".join("".join(c if c.isalnum() else " " for c in line.lower()).split())


def fingerprint(line):
    hashes = [word_hash(word.encode()) for word in set(line.split())]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_deduplicate(rows):
    first_seen = {}
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(text.split("\n")):
            first_seen.setdefault(normalise_line(line), (doc_id, line_no))
    edges = [
        (first_seen[a], first_seen[b])
        for a, b in itertools.combinations(first_seen, 2)
        if 5 * edit_distance.distance(a, b) <= max(len(a), len(b))
    ]
    representatives = set(
        samples.label_connected_components(first_seen.values(), edges).values()
    )
    for doc_id, text in rows:
        lines = [
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) in representatives
        ]
        if lines:
            yield doc_id, "\n".join(lines), *CONFLICTING_COLUMNS


@settings(max_examples=300)
@given(st.text("abé", max_size=80), st.text("abé", max_size=80), st.integers(0, 100))
def test_edit_distance_matches_reference(a, b, percent):
    expected = levenshtein(a, b)
    assert edit_distance.distance(a, b) == expected
    is_similar = 100 * expected <= (100 - percent) * max(len(a), len(b))
    assert edit_distance.are_similar(a, b, percent) == is_similar


@pytest.mark.parametrize("radius, n_lines", [(0, 5), (3, 10**11), (5, 0), (5, 10**9)])
def test_fingerprints_within_radius_share_key_at_any_corpus_size(radius, n_lines):
    masks = simhash.table_masks(radius, n_lines)
    rng = random.Random(0)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_normalisation_and_fingerprints_match_reference():
    lines = ["  Hello,  WORLD—“again” 42! ", "?!", "漢字。", samples.make_sentence(1)]
    words = simhash.normalise_words(pa.array(lines))
    normalised = [line.decode() for line in simhash.join_words(words).to_pylist()]
    assert normalised == [
        "hello world again 42",
        "",
        "漢 字",
        normalise_line(lines[-1]),
    ]
    assert simhash.fingerprints(words).view(np.uint64).tolist() == list(
        map(fingerprint, normalised)
    )


def crowd():
    """Build a skewed corpus with edited and rotated variants of three lines.

    One further line is repeated often enough to make up a third of the corpus.
    """
    rng, lines = random.Random(0), [samples.make_sentence(n) for n in range(150)]
    for n in range(500):
        words = samples.words(f"base{n % 3}", 40)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(40)] = f"typo{n}"
        rotation = rng.choice([0, 0, 0, 1, 15, 25])
        lines.append(" ".join(words[rotation:] + words[:rotation]))
    lines += [rng.choice(["Common line.", "COMMON, line!"]) for _ in range(310)]
    rng.shuffle(lines)
    return [
        (rng.getrandbits(40), "\n".join(batch)) for batch in itertools.batched(lines, 4)
    ]


@pytest.mark.parametrize("widening", [2, 8])
def test_skewed_corpus_matches_brute_force(documents, monkeypatch, widening):
    monkeypatch.setattr(fuzzy_lines, "WIDENING", widening)
    rows = crowd()
    assert_same_rows(
        fuzzy_lines.dedup_lines(documents(rows)).collect(),
        brute_force_deduplicate(rows),
    )


def test_salted_joins_match_brute_force(documents, at_scale):
    rows = crowd()
    assert_same_rows(
        fuzzy_lines.dedup_lines(documents(rows)).collect(),
        brute_force_deduplicate(rows),
    )


def with_typos(line, n_typos):
    """Return `line` with `n_typos` random character substitutions, deletions or insertions."""
    rng, chars = random.Random(line), list(line)
    for pos in rng.sample(range(len(line)), n_typos):
        chars[pos] = rng.choice(["x", "", f"x{line[pos]}"])
    return "".join(chars)


def test_removes_edited_lines_regardless_of_simhash_distance(documents):
    lines = []
    for n_words, seed in itertools.product([2, 4, 6, 10, 20, 40], range(8)):
        edit_words, typo_words, shift_words = (
            samples.words(f"{n_words}/{seed}/{n}", n_words) for n in range(3)
        )
        lines += [" ".join(edit_words), " ".join(typo_words), " ".join(shift_words)]
        edit_words[seed % n_words] = "edit"
        shifted = " ".join(shift_words[n_words // 6 :])
        lines += [
            " ".join(edit_words),
            with_typos(lines[-2], 1 + len(lines[-2]) // 12),
            shifted,
        ]
    rows = list(enumerate(lines))
    assert_same_rows(
        fuzzy_lines.dedup_lines(documents(rows)).collect(),
        brute_force_deduplicate(rows),
    )


@pytest.mark.parametrize("size", [10, 16, 40, 80, 100, 240, 1000])
def test_lines_with_ten_percent_typos_are_candidates(size):
    for seed in range(50):
        line = " ".join(samples.words(seed, size))[:size]
        pair = [line, with_typos(line, size // 10)]
        keys = [
            {k for _, key_batch in line_grams.keys([text], 80) for k in key_batch}
            for text in pair
        ]
        assert keys[0] & keys[1]
        assert line_grams.sketches_match(
            *np.split(line_grams.sketches(pair, 80), 2), size
        ).all()


def test_handles_edge_case_rows_and_very_long_lines(documents):
    words = samples.words("one line", 40_000)
    rows = [*samples.make_edge_case_rows(), (200, " ".join(words))]
    expected = [row for row in rows if row[0] not in (10, 2**62)] + [
        (10, "line\n\n"),
        (201, "-\nnew"),
    ]
    rows.append(
        (201, " ".join(["first", *words[1:9000], *words[9010:], "last"]) + "\n-\nnew")
    )
    result = fuzzy_lines.dedup_lines(documents(rows))
    assert_same_rows(
        result.collect(), [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_handles_empty_input(documents):
    assert fuzzy_lines.dedup_lines(documents([])).collect() == []


@pytest.mark.parametrize("percent", [0, 50, 80, 100])
def test_batch_similarity_matches_scalar_similarity(monkeypatch, percent):
    rng = random.Random(percent)
    pairs = [("", ""), ("", "a"), ("\0", ""), ("a" * 64, "a" * 64)]
    for _ in range(600):
        alphabet = rng.choice(["ab", "abcdefgh ", "a\u0161\u6f61\U00010061"])
        line = "".join(rng.choices(alphabet, k=rng.randrange(1, 330)))
        edited = with_typos(line, rng.randrange(len(line) // 3 + 1))
        offset = rng.choice([0, 0, len(line) // 10, len(line) // 5, len(line) // 2])
        pairs.append((line, edited[offset:] + rng.choice(["", edited[:offset]])))
    expected = [edit_distance.are_similar(*pair, percent) for pair in pairs]
    monkeypatch.setattr(edit_distance, "MIN_SIDE_BY_SIDE", 1)
    assert edit_distance.are_similar_batch(*zip(*pairs), percent).tolist() == expected
    single_pair_results = [
        edit_distance.are_similar_batch([a], [b], percent)[0] for a, b in pairs[:100]
    ]
    assert single_pair_results == expected[:100]


def test_large_bucket_yields_all_candidate_pairs():
    lines = [samples.make_sentence(n % 200)[: 20 + n % 70] for n in range(400)]
    nodes = np.arange(400)
    sizes = np.array(list(map(len, lines)))
    sketches, (a, b) = line_grams.sketches(lines, 80), np.triu_indices(400, 1)
    shorter, longer = np.sort([sizes[a], sizes[b]], axis=0)
    is_candidate = line_grams.sketches_match(sketches[a], sketches[b], shorter) & (
        5 * shorter >= 4 * longer
    )
    is_candidate &= a // 2 != b // 2
    candidates = line_grams.find_candidate_pairs(
        0 * nodes, nodes // 2, nodes, sizes, sketches, 80, 400
    )
    pairs = sorted(pair for *endpoints, _ in candidates for pair in zip(*endpoints))
    assert pairs and pairs == list(zip(a[is_candidate], b[is_candidate]))


def test_multi_pass_bucket_search_matches_single_pass(spark, monkeypatch):
    lines = [
        (n, n, with_typos(samples.make_sentence(n // 2), n % 2)) for n in range(40)
    ]
    lines_df = spark.createDataFrame(
        lines, "serial bigint, node bigint, spelling string"
    )
    with storage.scratch(spark, "passes") as materialize:
        bucketed = line_grams.in_shared_buckets(materialize(lines_df), 80, materialize)
        bucketed = materialize(bucketed.selectExpr("*", "node AS component"))
        (single_pass,) = line_grams.find_cross_component_pairs(bucketed, 80, 64)
        monkeypatch.setattr(simhash, "SHARD_SIZE", 5000)
        passes = [
            pairs.collect()
            for pairs in line_grams.find_cross_component_pairs(bucketed, 80, 64)
        ]
        assert len(passes) > 1 and all(passes)
        assert_same_rows(list(itertools.chain(*passes)), single_pass.collect())


def test_sliced_candidates_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "MIN_SLICE_PAIRS", 12)
    lines = [" ".join(samples.words(n // 2, 8)) for n in range(40)]
    rows = [(n, with_typos(line, 3 * (n % 2))) for n, line in enumerate(lines)]
    assert_same_rows(
        fuzzy_lines.dedup_lines(documents(rows)).collect(),
        brute_force_deduplicate(rows),
    )


def test_separate_key_shape_searches_match_brute_force(documents, monkeypatch):
    searched_shapes = []
    original_search = line_grams.in_shared_buckets

    def search_spy(lines, percent, materialize, shapes):
        searched_shapes.append(shapes)
        return original_search(lines, percent, materialize, shapes)

    monkeypatch.setattr(line_grams, "in_shared_buckets", search_spy)
    monkeypatch.setattr(line_grams, "MIN_LINES_TO_SEPARATE", 0)
    lines = [" ".join(samples.words(size, size))[:size] for size in range(14, 320, 7)]
    rows = list(
        enumerate(lines + [with_typos(line, len(line) // 12) for line in lines])
    )
    assert_same_rows(
        fuzzy_lines.dedup_lines(documents(rows)).collect(),
        brute_force_deduplicate(rows),
    )
    assert (
        len(searched_shapes) == 2
        and searched_shapes[0] + searched_shapes[1] == line_grams.KEY_SHAPES
    )


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_length_filter_excludes_only_dissimilar_lengths(percent):
    shorter = np.arange(1, 100_000)

    def has_length_peer(longer):
        length_classes = line_grams._length_classes(np.append(shorter, longer))
        return line_grams._has_similar_length_peer(
            np.tile(shorter, 2), length_classes, percent
        ).reshape(2, -1)

    assert has_length_peer(100 * shorter // percent).all()
    assert not has_length_peer(200 * shorter // percent)[:, :200].any()


def test_unfinished_bucket_reports_all_its_lines(spark):
    lines = [samples.make_sentence(0)] * 20 + [
        samples.make_sentence(n) for n in range(1, 6)
    ]
    sketches = line_grams.sketches(lines, 80)
    rows = [
        (n, n, len(line), sketches[n].tobytes(), [7]) for n, line in enumerate(lines)
    ]
    schema = (
        "component bigint, node bigint, size int, sketch binary, buckets array<bigint>"
    )
    (result,) = line_grams.find_cross_component_pairs(
        spark.createDataFrame(rows, schema), 80, 2
    )
    assert {row.node for row in result.filter("unfinished = 7").collect()} == set(
        range(25)
    )


def test_reuses_precomputed_sketches(spark):
    # Use dummy sketches so that recomputing one from the line would fail the assertion.
    line = samples.make_sentence(0)
    rows = [(n, n, line, len(line), bytes([n] * 64)) for n in range(3)]
    schema = "serial bigint, node bigint, spelling string, size int, sketch binary"
    with storage.scratch(spark, "sketches") as materialize:
        lines_df = materialize(spark.createDataFrame(rows, schema))
        actual = line_grams.in_shared_buckets(lines_df, 80, materialize).collect()
    assert {row.node: bytes(row.sketch) for row in actual} == {
        row[1]: row[4] for row in rows
    }


def test_batches_mixed_length_pairs_with_few_scalar_fallbacks(monkeypatch):
    rng, pairs = random.Random(0), []
    for size in [*range(60, 70), *range(100, 2500, 60)]:
        line = "".join(rng.choices("abcdefgh ", k=size))
        pairs.append((line, with_typos(line, rng.randrange(size // 7, size // 4))))
    expected = [
        5 * edit_distance.distance(*pair) <= max(map(len, pair)) for pair in pairs
    ]
    scalar_calls = []
    original_distance = edit_distance.distance
    monkeypatch.setattr(
        edit_distance,
        "distance",
        lambda a, b: scalar_calls.append(a) or original_distance(a, b),
    )
    assert edit_distance.are_similar_batch(*zip(*pairs), 80).tolist() == expected
    assert 0 < sum(expected) < len(pairs) and len(scalar_calls) < 10


def test_tiled_edit_distance_is_exact(monkeypatch):
    monkeypatch.setattr(edit_distance, "MIN_SIDE_BY_SIDE", 1)
    rng, pairs = random.Random(0), []
    for size, offset in itertools.product(
        [0, 1, 63, 64, 65, 128, 300, 700], [0, 1, 63, 64, 65, 200]
    ):
        line = "".join(rng.choices("ab \u0161", k=size))
        edited = with_typos(line, size // 10)
        variants = (
            line[offset:],
            edited[: size - offset],
            edited[offset:] + edited[:offset],
        )
        pairs += [sorted((line, variant), key=len) for variant in variants]
    distances = np.array([edit_distance.distance(*pair) for pair in pairs])
    assert edit_distance._within_edit_distance(*zip(*pairs), distances)[0].all()
    assert not edit_distance._within_edit_distance(*zip(*pairs), distances - 1)[0].any()


def test_long_near_duplicate_with_middle_edit_skips_full_edit_distance(monkeypatch):
    line = " ".join(samples.words("long", 2000))[:4000]
    monkeypatch.delattr(edit_distance, "distance")
    assert edit_distance.are_similar_batch(
        [line], [f"#{line[1:2005]}#{line[2006:-1]}#"], 80
    ).all()


def reference_min_hashes(line, width, n_bins):
    padding = "\0" * (min(width, line_grams.SKETCH_WIDTH) - 1)
    code_points = np.array(
        list(map(ord, f"{padding}{line}{padding}".ljust(width, "\0"))), np.uint64
    )
    ngrams = texts.window_hashes(texts.mix64(code_points), width).tolist()
    step = 2**32 // (len(ngrams) // 3 + 32)
    positional_counts = Counter(
        (ngram + pos * step) % 2**64 >> 32 for pos, ngram in enumerate(ngrams)
    )
    hashes = np.array(
        [
            ngram << 32 | n
            for ngram in positional_counts
            for n in range(positional_counts[ngram])
        ],
        np.uint64,
    )
    min_by_bin, iteration = {}, 0
    while len(min_by_bin) < n_bins:
        hashes = texts.mix64(hashes + (iteration + 1))
        for value in sorted(hashes.tolist()):
            min_by_bin.setdefault(
                (value & 0xFFFF) * n_bins >> 16, iteration << 48 | value >> 16
            )
        iteration += 1
    return [min_by_bin[bin_index] for bin_index in range(n_bins)]


@pytest.mark.parametrize("width, n_bins", [(1, 128), (4, 128), (14, 64)])
def test_minhashes_are_independent_of_other_lines_in_batch(width, n_bins):
    lines = ["", "a", "a", "a" * 90, "a" * 90, "ab" * 47, "漢 字"]
    lines += [" ".join(samples.words(size, size))[:size] for size in range(1, 900, 13)]
    expected = [reference_min_hashes(line, width, n_bins) for line in lines]
    assert line_grams.compute_minhashes(lines, width, n_bins).tolist() == expected


def test_small_buckets_yield_all_candidate_pairs():
    lines = [samples.make_sentence(n % 3)[: 20 + n % 70] for n in range(400)]
    nodes = np.arange(400)
    sizes = np.array(list(map(len, lines)))
    sketches, (a, b) = line_grams.sketches(lines, 80), np.triu_indices(400, 1)
    shorter, longer = np.sort([sizes[a], sizes[b]], axis=0)
    is_candidate = line_grams.sketches_match(sketches[a], sketches[b], shorter) & (
        5 * shorter >= 4 * longer
    )
    is_candidate &= (a % 13 == b % 13) & (a // 50 != b // 50)
    candidates = line_grams.find_candidate_pairs(
        nodes % 13, nodes // 50, nodes, sizes, sketches, 80, 64
    )
    pairs = sorted(pair for *endpoints, _ in candidates for pair in zip(*endpoints))
    assert pairs and pairs == list(zip(a[is_candidate], b[is_candidate]))
