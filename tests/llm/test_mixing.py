import math

import pytest
from pyspark.sql import functions as F

from digit_audit.llm.mixing import mix_sources, poisson_steps, smoothed_weights


@pytest.mark.parametrize("mean", [0.001, 0.4, 1.0, 7.5, 900.0])
def test_steps_are_the_poisson_distribution(spark, mean):
    steps = poisson_steps(spark.createDataFrame([("a", mean)], "mix_source string, mean double")).first()["mix_steps"]
    total = 0.0
    for k, p in enumerate(steps):
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        assert p == pytest.approx(total, abs=1e-9)
    assert steps[-1] == pytest.approx(1, abs=1e-9)


def corpus(spark):
    return spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('x', CAST(1 + id % 40 AS INT)) AS text", "IF(id % 10 < 8, 'big', IF(id % 10 = 8, 'small', NULL)) AS source"
    )


def test_sources_reach_their_shares(spark):
    docs = corpus(spark)
    weights = spark.createDataFrame([("big", 2.0), ("small", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, seed=3)
    assert mixed.columns == docs.columns
    size = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.length("text") + 1).alias("n")).collect()}
    total, before = sum(size.values()), docs.agg(F.sum(F.length("text") + 1)).first()[0]
    assert total == pytest.approx(before, rel=0.03)
    assert size["big"] / total == pytest.approx(0.5, abs=0.02)
    assert size["small"] / total == pytest.approx(0.25, abs=0.02)
    copies = mixed.where("source = 'small'").groupBy("doc_id").count().groupBy("count").agg(F.count("*").alias("n")).collect()
    found = {r["count"]: r[1] for r in copies}
    mean = 0.25 * before / docs.where("source = 'small'").agg(F.sum(F.length("text") + 1)).first()[0]
    assert found[2] / 3000 == pytest.approx(math.exp(-mean) * mean**2 / 2, abs=0.03)


def test_same_seed_same_mix(spark):
    docs = corpus(spark)
    weights = smoothed_weights(docs)

    def count(seed, parts):
        rows = mix_sources(docs.repartition(parts), weights, seed=seed).groupBy("doc_id").count().collect()
        return {tuple(r) for r in rows}

    assert count(1, 2) == count(1, 5) != count(2, 2)


def test_order_is_shuffled(spark):
    ids = [r["doc_id"] for r in mix_sources(corpus(spark), smoothed_weights(corpus(spark))).select("doc_id").collect()]
    rising = sum(a < b for a, b in zip(ids, ids[1:])) / len(ids)
    assert rising == pytest.approx(0.5, abs=0.03)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, "", "b"), (3, "t" * 200_000, None), (4, "left out", "c"), (5, "x", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS weight", "3 AS count")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 1.0), ("c", 0.0), ("gone", 5.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, size_factor=5)
    assert mixed.columns == docs.columns
    assert {r["source"] for r in mixed.select("source").distinct().collect()} <= {"a", "b", None}
    empty = docs.limit(0)
    assert mix_sources(empty, weights).collect() == [] and mix_sources(empty, smoothed_weights(empty)).collect() == []
