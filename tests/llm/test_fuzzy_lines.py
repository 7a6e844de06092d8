"""Tests that exact and near-duplicate lines are removed and all other content is preserved."""

from __future__ import annotations

import re
import string
from itertools import combinations, product
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import array, bit_count, col, expr, levenshtein, lit, struct

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    replace_random_words,
    get_physical_plan,
    random_text,
    union_find_components,
    with_conflicting_columns,
    words,
)
from tillscope.llm import fuzzy_lines
from tillscope.llm.fuzzy_lines import SimHash, deduplicate_lines
from tillscope.llm.line_grams import (
    ngram_sketch_fields,
    build_ngram_sketches,
    ngram_sketches_match,
)
from tillscope.llm.queries import line_dedup
from tillscope.sources.folders import materialize


def fingerprints(spark, lines: list[str]) -> dict[int, list[int]]:
    lines_df = spark.createDataFrame(enumerate(lines), "node long, text string")
    result_df = SimHash().fingerprints(lines_df)
    assert "Python" not in get_physical_plan(result_df)
    return dict(collect_rows(result_df))


def test_keeps_first_occurrence_and_handles_edge_case_rows(table):
    line = random_text(1, 400)
    huge_line = random_text(2, 60_000)
    reordered = " ".join(reversed(line.split()))
    numbered_lines = "\n".join(f"w{n}" for n in range(5000))
    # Lines from w100 onward form one cluster, linked transitively by one edit in five characters.
    retained_lines = "\n".join(f"w{n}" for n in range(101))
    dissimilar_lines = "\n".join(random_text(n, 3) for n in range(10, 5010))
    cases = [
        (
            1,
            f"Hello, World!\n{line}\n\nhello   world",
            f"Hello, World!\n{line}\n",
            4,
            1,
        ),
        (
            2,
            f"{replace_random_words(line, 1, 3)}\n---\nÉté 1\r\n{reordered}",
            f"---\nÉté 1\r\n{reordered}",
            4,
            1,
        ),
        (3, "été 1\n---\nété 2", "---", 3, 2),
        (3, "été 1\n---\nété 2", "---", 3, 2),
        (3, "HELLO WORLD", "", 1, 1),
        (4, None, None, 0, 0),
        (5, "", "", 1, 0),
        (None, "hello world", "hello world", 1, 0),
        (
            6,
            f"{huge_line}\n{numbered_lines}",
            f"{huge_line}\n{retained_lines}",
            5001,
            4899,
        ),
        (7, f"{numbered_lines}\nmine\n{huge_line}", "mine", 5002, 5001),
        (8, f"été 1\n{dissimilar_lines}", dissimilar_lines, 5001, 1),
        (8, f"été 1\n{dissimilar_lines}", dissimilar_lines, 5001, 1),
    ]
    docs_df = with_conflicting_columns(table("documents", [case[:2] for case in cases]))
    deduped_df = deduplicate_lines(docs_df)
    assert deduped_df.columns == [
        *docs_df.columns,
        "n_lines",
    ] and "Python" not in get_physical_plan(deduped_df)
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed", "kept"),
        [(doc_id, *expected, "mine") for doc_id, _, *expected in cases],
    )


def test_clusters_match_brute_force(spark, corpus):
    lines = [
        replace_random_words(random_text(n % 4, 40), n % 3, seed=100 + n)
        for n in range(120)
    ]
    lines += [" ".join(Random(n).sample(words(0, 40), 40)) for n in range(10)]
    Random(0).shuffle(lines)
    nodes = range(len(lines))

    def is_similar(a: int, b: int) -> bool:
        [(distance,)] = duckdb.execute(
            "SELECT levenshtein(?, ?)", [lines[a], lines[b]]
        ).fetchall()
        return 5 * distance <= max(len(lines[a]), len(lines[b]))

    components = union_find_components(
        nodes, [pair for pair in combinations(nodes, 2) if is_similar(*pair)]
    )
    assert 14 <= len(set(components.values())) < len(set(lines))
    assert_rows_equal(
        line_dedup(spark, corpus(documents=enumerate(lines))).select("doc_id", "text"),
        [(n, line if components[n] == n else "") for n, line in enumerate(lines)],
    )


def test_removes_near_duplicates_within_edit_distance_threshold(table):
    # Synthetic edits: one word changed, a fifth of the words changed, a prefix, and scattered typos.
    mutations = [
        lambda line, seed: replace_random_words(line, 1, seed),
        lambda line, seed: replace_random_words(
            line, max(1, len(line.split()) // 5), seed
        ),
        lambda line, seed: random_text(seed, 30)[: len(line) // 5] + line,
        lambda line, seed: "".join(
            "0" if n % 16 == 3 else c for n, c in enumerate(line)
        ),
    ]
    pairs = []
    for seed, (size, mutate, _) in enumerate(
        product([2, 5, 10, 25, 100], mutations, range(20))
    ):
        pairs.append(
            (random_text(seed, size), mutate(random_text(seed, size), 10_000 + seed))
        )
    similarity_sql = (
        "SELECT 5 * levenshtein($1, $2) <= greatest(length($1), length($2))"
    )
    similar_ids = {
        n
        for n, pair in enumerate(pairs)
        if duckdb.execute(similarity_sql, pair).fetchall()[0][0]
    }

    deduped_df = deduplicate_lines(table("documents", enumerate(map("\n".join, pairs))))
    detected_ids = {row.doc_id for row in deduped_df.filter("n_removed > 0").collect()}
    assert 300 < len(similar_ids) < len(pairs) and detected_ids <= similar_ids
    assert len(detected_ids) >= 0.99 * len(similar_ids)


def test_codegen_prefilter_compares_signatures_at_level_of_longer_line(spark):
    lines = [
        replace_random_words(random_text(0, 60), n, seed=n)[: 190 + 7 * n % 25]
        for n in range(40)
    ]
    lines_df = spark.createDataFrame(enumerate(lines), "node long, text string")
    sketches_df = materialize(build_ngram_sketches(lines_df, 80))
    signatures, levels = {}, {}
    for node, level, minima in collect_rows(
        sketches_df.select("node", "level", "minima")
    ):
        levels[node] = level
        signatures[node] = dict(
            enumerate(np.array(minima).view(np.uint16).reshape(-1, 80) & 15, level)
        )

    def signatures_match(a: int, b: int) -> bool:
        level = max(levels[a], levels[b])
        return bool((signatures[a][level] == signatures[b][level]).sum() >= 20)

    flattened_df = sketches_df.select("node", struct(*ngram_sketch_fields(80)))
    pairs_df = flattened_df.toDF("a", "x").crossJoin(flattened_df.toDF("b", "y"))
    result_df = pairs_df.select("a", "b", ngram_sketches_match(col("x"), col("y"), 80))
    expected = [(a, b, signatures_match(a, b)) for a, b in product(levels, repeat=2)]
    assert len(set(levels.values())) == len({row[2] for row in expected}) == 2
    assert "lambda" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, expected)


def test_simhash_bits_are_majority_vote_of_word_bits(spark):
    letters = list(string.ascii_lowercase)
    blocks = fingerprints(spark, [*letters, "a b c c", " ".join(letters)])
    sorted_blocks = np.array([blocks[n] for n in sorted(blocks)])
    *word_bits, odd_count_bits, even_count_bits = (
        sorted_blocks[:, :, None] >> np.arange(64) & 1
    )
    assert (odd_count_bits == (np.sum(word_bits[:3], axis=0) >= 2)).all()
    assert (even_count_bits == (np.sum(word_bits, axis=0) > 13)).all()
    assert (np.max(word_bits, axis=0).sum(axis=1) == 32).all()


def test_simhash_includes_every_word_of_long_lines(spark):
    vocabulary = words(0, 1000)
    sizes = [127, 128, 254, 255, 1000]
    blocks = fingerprints(
        spark, [*vocabulary, *(" ".join(vocabulary[:size]) for size in sizes)]
    )
    bits = (
        np.array([blocks[n] for n in sorted(blocks)])[:, :, None] >> np.arange(64) & 1
    )
    for size, line_bits in zip(sizes, bits[len(vocabulary) :]):
        assert (line_bits == (2 * bits[:size].sum(axis=0) > size)).all()


def test_most_paragraphs_with_one_changed_word_share_a_block(spark):
    originals = [random_text(n, 100) for n in range(200)]
    blocks = fingerprints(
        spark, originals + [replace_random_words(line, 1, 999) for line in originals]
    )
    assert (
        np.mean([np.equal(blocks[n], blocks[n + 200]).any() for n in range(200)]) > 0.75
    )


def test_edit_similarity_threshold_is_inclusive(spark):
    cases = [("abcdefghij", "abcdefgh", True), ("abcdefghi", "abcdefg", False)]
    cases += [("abcdefgh j", "abcdefgh", True), ("abcdefg i", "abcdefg", False)]
    pairs_df = spark.createDataFrame(cases, "a string, b string, alike boolean")
    assert_rows_equal(
        pairs_df.withColumn("alike", SimHash().similar(col("a"), col("b"))), cases
    )


def test_similarity_fast_paths_match_exact_edit_distance(spark):
    random, cases = Random(0), []
    for seed in range(1500):
        line = random.choices(
            words(seed, random.choice([2, 50])), k=random.randint(1, 40)
        )
        edited = list(line)
        for _ in range(random.randint(1, 4)):
            start = random.randrange(len(edited) + 1)
            edited[start : start + random.randrange(3)] = random.choices(
                line, k=random.randrange(3)
            )
        cases.append((" ".join(line), " ".join(edited) or "x"))
    pairs_df = spark.createDataFrame(cases, "a string, b string")
    reference_sql = "a, b, 5 * levenshtein(a, b) <= greatest(length(a), length(b))"
    expected = duckdb.from_arrow(pairs_df.toArrow()).project(reference_sql).fetchall()
    assert_rows_equal(
        pairs_df.withColumn("alike", SimHash().similar(col("a"), col("b"))), expected
    )


def test_megabyte_line_with_insertions_avoids_quadratic_comparison(spark):
    prefix = random_text(1, 70_000)
    suffix = random_text(2, 70_000)
    pair_df = spark.createDataFrame(
        [(f"{prefix} {suffix}", f"new {prefix} words {suffix}")], ["a", "b"]
    )
    assert collect_rows(pair_df.select(SimHash().similar(col("a"), col("b")))) == [
        (True,)
    ]


def test_anchored_distance_is_tight_upper_bound_for_word_insertions_and_deletions(
    spark,
):
    cases = []
    for seed in range(100):
        line = [f"é{word}" for word in words(seed, 80)]
        cases.append(
            (
                " ".join(line),
                " ".join(["new", *line[:30], *line[31:60], "ü", *line[60:]]),
            )
        )
    bound_col = fuzzy_lines._anchored_edit_distance(col("a"), col("b"), lit(120))
    pairs_df = spark.createDataFrame(cases, "a string, b string")
    distances = collect_rows(pairs_df.select(levenshtein("a", "b"), bound_col))
    assert all(exact <= upper_bound <= exact + 10 for exact, upper_bound in distances)


def test_hashing_fits_jit_limit_and_covers_every_ngram(spark, settings, capsys):
    lines = [random_text(n, 20)[:length] for n, length in enumerate(range(33, 64))]
    lines_df = materialize(
        spark.createDataFrame(enumerate(lines), "node long, text string")
    )
    ngrams = [
        (n, f"   {t}   "[i : i + 4])
        for n, t in enumerate(lines)
        for i in range(len(t) + 3)
    ]
    minhash_sql = "min(xxhash64({}, xxhash64(encode(gram, 'UTF-32'))) ^ shiftleft({}L, 61)) & 65535"
    minima = array(*[expr(minhash_sql.format(*divmod(n, 8))) for n in range(80)])
    expected_df = (
        spark.createDataFrame(ngrams, "node long, gram string")
        .groupBy("node")
        .agg(minima)
    )
    with settings({"spark.sql.adaptive.enabled": "false"}):
        sketches_df = build_ngram_sketches(lines_df, 80)
        sketches_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert max(map(int, method_sizes)) <= 8000
    packed = collect_rows(sketches_df.select("node", "minima"))
    assert_rows_equal(
        expected_df,
        [(n, np.array(longs).view(np.uint16).tolist()) for n, longs in packed],
    )


@pytest.mark.parametrize("blocks, block_bits", [(6, 32), (9, 8), (3, 24), (2, 64)])
def test_simhash_packing_preserves_bit_count(spark, blocks, block_bits):
    simhash = SimHash(blocks=blocks, block_bits=block_bits)
    lines_df = spark.createDataFrame(
        [(n, random_text(n, 9)) for n in range(50)], "node long, text string"
    )
    unpacked_count = sum(bit_count(col("sketch")[n]) for n in range(blocks))
    packed_count = sum(map(bit_count, simhash.packed(col("sketch"))))
    assert all(
        a == b
        for a, b in collect_rows(
            simhash.fingerprints(lines_df).select(unpacked_count, packed_count)
        )
    )
