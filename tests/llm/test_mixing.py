import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import reduce
from itertools import permutations

from pyspark.sql.functions import avg, col, expr, lit, spark_partition_id, xxhash64

from starsift.functions.hashing import seeded_uniform
from starsift.llm import mixing
from starsift.llm.mixing import cyclic_weights, fixed_weights, mix_sources, plan_mix
from starsift.llm.queries import source_mix
from starsift.llm.tables import read_documents
from starsift.plans.sizing import literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_text, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    session_setting,
    read_input_rows,
)

SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_FN = cyclic_weights((1, 2, 3))


def count_words(text):
    return len((text or "").encode().split())


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def assert_meets_targets(plan_rows, rows):
    sizes, targets = expected_targets(rows)
    expected = [
        (i, source, count_words(text), sizes[source], targets[source])
        for i, text, source in rows
    ]
    assert_rows_equal([row[:5] for row in plan_rows], expected)
    sampled_words = Counter()
    max_doc_size = defaultdict(int)
    for _, source, size, source_size, target, copies in plan_rows:
        assert abs(copies - target / source_size) < 1 if size else copies == 0
        sampled_words[source] += size * copies
        max_doc_size[source] = max(max_doc_size[source], size)
    assert all(
        abs(sampled_words[s] - targets[s]) <= max_doc_size[s] / 2 + 1e-3
        for s in targets
    )


def make_edge_case_rows():
    sources = ["hot"] * 6 + ["B", "a", "é", "￿", "😀", "", None]
    rows = [
        (n, make_text(5 + n % 40, n), sources[n % len(sources)]) for n in range(700)
    ]
    rows += [(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2000, None, "wordless"),
        (2001, make_text(30_000, 1), "long"),
        (5, "same id", "a"),
    ]
    return rows + [(None, "repeated row", "repeats")] * 5000


def test_every_source_meets_target_with_deep_aggregation_tree(spark, no_broadcast):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        literal_table(spark, rows, SCHEMA), "size", "target", "copies"
    )
    plan_df = plan_mix(docs, WEIGHT_FN, fan_in=8)
    assert_meets_targets(collect_rows(plan_df), rows)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(plan_df))


def test_mix_matches_planned_copies_regardless_of_partitioning(spark):
    docs = with_conflicting_columns(
        literal_table(spark, make_edge_case_rows(), SCHEMA), "copies", "row_hash"
    )
    planned_copies = Counter()
    for doc_id, source, *_, copies in collect_rows(plan_mix(docs, WEIGHT_FN)):
        planned_copies[doc_id, source] += copies
    mixed_df = mix_sources(docs.repartition(7, "text"), WEIGHT_FN)
    assert mixed_df.columns == docs.columns
    assert Counter(collect_rows(mixed_df.select("doc_id", "source"))) == planned_copies


def test_heavily_duplicated_rows_are_exploded_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_REPEATS_AT_ONCE", 10)
    docs = literal_table(spark, [(None, "two words", "only")] * 1001, SCHEMA)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        plan_rows = collect_rows(
            plan_mix(docs, WEIGHT_FN, share=1.7).select(spark_partition_id(), "copies")
        )
    assert Counter(copies for _, copies in plan_rows) == {1: 300, 2: 701}
    assert max(Counter(partition_id for partition_id, _ in plan_rows).values()) < 500


def test_mix_shuffles_texts_once(spark, tiny_dir, no_broadcast):
    mixed_df = mix_sources(read_documents(spark, tiny_dir), WEIGHT_FN)
    assert get_physical_plan(mixed_df).count("Exchange hashpartitioning") == 2


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = spark.range(12_000).select(
        col("id").alias("doc_id"),
        expr("repeat('w ', int(1 + 9 * (id % 3)))").alias("text"),
        expr("if(id % 2 = 0, 'wanted', 'unwanted')").alias("source"),
    )
    plan_df = plan_mix(docs, fixed_weights({"wanted": 1}), share=0.15, fan_in=100)
    sampling_rates_df = plan_df.groupBy("source", "size").agg(avg("copies"))
    expected = [
        (s, n, p) for s, p in (("wanted", 0.3), ("unwanted", 0.0)) for n in (1, 10, 19)
    ]
    assert_rows_equal(sampling_rates_df, expected, tolerance=0.05)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(mix_sources(literal_table(spark, [], SCHEMA), WEIGHT_FN), [])


def test_source_mix_meets_targets_on_sample_data(spark, small_dir):
    rows = [
        (i, text, source)
        for i, text, _, source, _ in read_input_rows(small_dir, "documents")
    ]
    result_df = source_mix(spark, small_dir).withColumn(
        "copies", expr("taken DIV size")
    )
    plan_df = result_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )
    assert_meets_targets(collect_rows(plan_df), rows)


def test_tree_sampling_matches_sequential_pivotal_sampling(spark):
    rows = [(n, make_text(3 + n % 11, n), "only") for n in range(40)]
    fan_in = 3
    docs = literal_table(spark, rows, SCHEMA)
    hashed_df = docs.select("doc_id", mixing._row_hash(docs))
    hashes = dict(
        collect_rows(hashed_df.select("doc_id", xxhash64(lit(1), "row_hash")))
    )
    pairs_df = literal_table(
        spark, permutations(hashes.values(), 2), "one bigint, other bigint"
    )
    uniform_rows = collect_rows(pairs_df.select("*", seeded_uniform(1, "one", "other")))
    uniforms = {(left, right): value for left, right, value in uniform_rows}
    capacity = {doc_id: count_words(text) for doc_id, text, _ in rows}
    mass = {doc_id: Fraction(3, 8) * size for doc_id, size in capacity.items()}

    def pivotal_step(left, right):
        """Transfer mass until one document is empty or full, preserving both expected values."""
        max_gain = min(capacity[left] - mass[left], mass[right])
        max_loss = min(mass[left], capacity[right] - mass[right])
        delta = (
            max_gain
            if uniforms[hashes[left], hashes[right]] * (max_gain + max_loss) < max_loss
            else -max_loss
        )
        mass[left], mass[right] = mass[left] + delta, mass[right] - delta
        return right if mass[left] in (0, capacity[left]) else left

    node_by_doc = {
        doc_id: doc_hash % math.ceil(len(rows) / fan_in)
        for doc_id, doc_hash in hashes.items()
    }
    while len(node_by_doc) > 1:
        docs_by_node = defaultdict(list)
        for doc_id in sorted(
            node_by_doc, key=lambda x: (capacity[x], hashes[x]), reverse=True
        ):
            docs_by_node[node_by_doc[doc_id]].append(doc_id)
        node_by_doc = {
            reduce(pivotal_step, doc_ids): node // fan_in
            for node, doc_ids in docs_by_node.items()
        }

    plan_df = plan_mix(docs, WEIGHT_FN, share=1.375, fan_in=fan_in).select(
        "doc_id", "copies"
    )
    assert_rows_equal(
        plan_df,
        [(doc_id, 1 + (2 * mass[doc_id] >= capacity[doc_id])) for doc_id in capacity],
    )
