"""Text statistics against a plain count, and learned rules on rows made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from keelson.llm import quality

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_statistics(spark, docs, no_docs):
    draw = random.Random(3)
    odd = ["a b c a b c", "a a a a a", " x\nx\n x\n\t\n", "   é", "a\rb\x0bc\x0cd", "<<|>>", "a b", "\n\n"]
    odd += ["".join(draw.choices(["a", "b", " ", "\n", "é ", "# "], k=draw.randrange(80))) for _ in range(200)]
    table = docs.unionByName(spark.createDataFrame([(k, t) for k, t in enumerate(odd)], "doc_id bigint, text string"), allowMissingColumns=True)
    got = quality.with_statistics(table.withColumn("stats", F.lit(1)))
    assert got.columns == [*table.columns, "stats"]
    rows = got.collect()
    assert len(rows) == table.count()
    for r in rows:
        assert tuple(r["stats"]) == plain_statistics(r["text"]), r["text"]
    assert quality.with_statistics(no_docs).isEmpty()


def test_rules_find_what_separates_rows(spark):
    draw = random.Random(1)
    rows = [(draw.random(), draw.random(), draw.random()) for _ in range(3000)]
    table = spark.createDataFrame([(a, b, c, (a > 0.7 and b < 0.4) or c > 0.9) for a, b, c in rows], "a double, b double, c double, bad boolean")
    features = {n: F.col(n) for n in "abc"}
    rules = quality.learn_rules(table.where("bad is not null"), features, F.col("bad"))
    named = table.withColumn("rule", quality.first_rule(rules, features))
    caught, lost = named.agg(F.avg(F.when(F.col("bad"), F.col("rule").isNotNull().cast("int"))), F.avg(F.when(~F.col("bad"), F.col("rule").isNotNull().cast("int")))).first()
    assert caught > 0.9 and lost < 0.01
    assert {c.feature for rule in rules for c in rule} == {"a", "b", "c"}


def test_no_rules_without_both_kinds(spark):
    rows = spark.range(100).select((F.col("id") % 7).alias("x"), F.lit(None).cast("boolean").alias("unknown"), F.lit(True).alias("bad"))
    for label in ("unknown", "bad"):
        assert quality.learn_rules(rows, {"x": F.col("x")}, F.col(label)) == []
    noise = spark.range(400).select((F.col("id") % 7).alias("x"), (F.xxhash64("id") % 2 == 0).alias("bad"))
    assert quality.learn_rules(noise, {"x": F.col("x")}, F.col("bad")) == []
