"""Quality rules for documents: text statistics, and a decision list learned from labelled rows.

Every document gets a few counts, computed by Spark's own functions in one pass over its text.
Sequential covering then learns rules that tell unwanted documents by these counts. A rule is a
conjunction of thresholds such as ``symbols >= 0.4 and word_length < 3``. It grows by the condition
that gains most on two thirds of the labelled rows, and is pruned on the rest, where it must also
prove precise enough to be kept. Rows that a rule covers are taken out before the next one is grown.
The finished list is one ordered conditional expression.

All labelled rows take part. They stay in Spark as counts per cell of a grid of cut points; each
step collects one count per feature and cut point, whatever the number of rows.

Defined results for odd input: a null or wordless text has only zeros. Rows without a label are
never learned from; without rows of both kinds there are no rules, and nothing is rejected.
Repeated rows count as often as they occur. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.rows import column, text_or_empty
from keelson.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
NOT_A_WORD = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3


def _once(df: DataFrame, **values: Column) -> DataFrame:
    """Add columns that later expressions may use several times and that are still computed once.

    The optimizer copies an expression into those that use it, but not across a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[v.alias(k) for k, v in values.items()]))))


def _neighbours(items: str, join) -> Column:
    """``join`` of every two neighbours of an array."""
    return F.zip_with(F.slice(items, 1, F.greatest(F.size(items) - 1, F.lit(0))), F.slice(items, 2, F.size(items)), join)


def with_statistics(docs: DataFrame, text_col: str = "text", into: str = "stats") -> DataFrame:
    """``docs`` with a struct of counts of each whole text; it replaces a column of that name.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters that are
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``,
    words in a window of three words that the text holds at least twice.
    """
    # Numbered names cannot clash with those used below.
    numbered = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    rows = docs.select(*[column(c).alias(n) for c, n in numbered.items()], text_or_empty(text_col).alias("text"))
    rows = _once(rows, inner=F.btrim("text", F.lit(WHITE_SPACE)))
    rows = _once(rows, words=F.when(F.col("inner") != "", F.split("inner", NOT_A_WORD)).otherwise(F.array().cast("array<string>"))).drop("inner")
    windows = F.transform(
        F.slice("words", WINDOW, F.size("words")), lambda last, i: F.xxhash64(F.get("words", i), F.get("words", i + 1), last)
    )
    rows = _once(rows, windows=windows)
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    nothing = F.array().cast("array<struct<h:bigint,at:int>>")
    rows = _once(rows.select(*numbered.values(), "text", "words", F.when(some_repeat, placed).otherwise(nothing).alias("placed")), by_hash=F.col("placed"))
    equal = F.flatten(_neighbours("by_hash", lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))))
    rows = _once(rows, starts=F.sort_array(F.array_distinct(equal)))
    covered = F.aggregate(_neighbours("starts", lambda a, b: F.least(b - a, F.lit(WINDOW))), F.lit(0), lambda total, n: total + n)
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    rows = _once(rows, lines=lines)
    stats = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("starts") > 0, covered + WINDOW).otherwise(0).cast("long").alias("n_repeat_words"),
    )
    return rows.select(*[F.col(n).alias(c) for c, n in numbered.items() if c != into], stats.alias(into))


@dataclass(frozen=True)
class Condition:
    """``feature >= cut`` or, if not ``above``, ``feature < cut``."""

    feature: str
    cut: float
    above: bool

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.cut:g}"

    def column(self, features: Mapping[str, Column]) -> Column:
        value = features[self.feature]
        return value >= self.cut if self.above else value < self.cut


Rule = tuple[Condition, ...]


def first_rule(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """The text of the first rule that a row meets, or null: one ordered conditional expression."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column(features)
        found = F.when(met, F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def learn_rules(
    rows: DataFrame,
    features: Mapping[str, Column],
    unwanted: Column,
    max_rules: int = 8,
    max_conditions: int = 3,
    cuts: int = 64,
    least_precision: float = 0.95,
    least_rows: int = 5,
) -> list[Rule]:
    """Rules that cover rows for which ``unwanted`` is true and hardly any for which it is false.

    A rule is kept if at least ``least_precision`` of the rows that it covers in the third it was not
    grown on are unwanted, and there are at least ``least_rows`` of them. ``cuts`` bounds the
    thresholds tried per feature.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    names = list(features)
    known = rows.select(*[features[n].cast("double").alias(n) for n in names], unwanted.alias("bad")).where(F.col("bad").isNotNull())
    # A draw by content would put all copies into one part, which is as wanted.
    known = known.withColumn("part", F.pmod(F.xxhash64(*names), F.lit(3)) == 0).checkpoint()
    steps = [(k + 0.5) / cuts for k in range(cuts)]
    ends = known.groupBy("bad").agg(*[F.percentile_approx(n, steps, 10_000).alias(n) for n in names]).collect()
    values = {n: sorted({v for r in ends for v in r[n] or []}) for n in names}
    if len(ends) < 2:
        return []

    def cell(name: str) -> Column:
        """How many cut points the value reaches."""
        reached = F.filter(F.array(*map(F.lit, values[name])), lambda cut: F.col(name) >= cut)
        return F.size(reached).alias(name)

    left = known.select(*map(cell, names), "bad", "part").groupBy(*names, "bad", "part").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    places = {n: F.col(n) for n in names}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _pruned(left.where("part"), _grown(left.where("not part"), names, max_conditions), places, least_precision, least_rows)
        if not rule:
            break
        rules.append(tuple(Condition(c.feature, values[c.feature][int(c.cut) - 1], c.above) for c in rule))
        left = left.where(first_rule([rule], places).isNull())
    return rules


def _grown(cells: DataFrame, names: Sequence[str], max_conditions: int) -> Rule:
    """Conditions on places in the grid, each the one that gains most after those before it."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        within = cells.where(first_rule([rule], {n: F.col(n) for n in names}).isNotNull())
        by_place = F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("place")) for n in names]))
        counts = within.select("bad", "n", by_place).groupBy("feature", "place").agg(
            F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"), F.sum("n").alias("all")
        )
        best, best_gain = None, 0.0
        table = counts.collect()
        for name in names:
            own = sorted((r["place"], r["bad"], r["all"]) for r in table if r["feature"] == name)
            bad, total = sum(r[1] for r in own), sum(r[2] for r in own)
            if not bad:
                return ()
            below_bad = below = 0
            for (_, b, n), (place, _, _) in zip(own, own[1:], strict=False):
                below_bad, below = below_bad + b, below + n
                for above, p, t in ((True, bad - below_bad, total - below), (False, below_bad, below)):
                    gain = p * (log2(p / t) - log2(bad / total)) if p else 0.0
                    if gain > best_gain + 1e-9:
                        best, best_gain = Condition(name, place, above), gain
        if best is None:
            break
        rule += (best,)
    return rule


def _pruned(cells: DataFrame, rule: Rule, places: Mapping[str, Column], least_precision: float, least_rows: int) -> Rule:
    """The beginning of ``rule`` that does best on rows it was not grown on; empty if none is good enough."""
    if not rule:
        return ()
    sums = []
    for k in range(1, len(rule) + 1):
        met = first_rule([rule[:k]], places).isNotNull()
        sums += [F.sum(F.when(met & F.col("bad"), F.col("n"))), F.sum(F.when(met, F.col("n")))]
    counted = [n or 0 for n in cells.agg(*sums).first()]
    good = [
        ((2 * bad - total) / total, -k)
        for k, (bad, total) in enumerate(zip(counted[::2], counted[1::2], strict=True), 1)
        if bad >= least_rows and bad >= least_precision * total
    ]
    return rule[: -max(good)[1]] if good else ()


def shares(stats: str = "stats") -> dict[str, Column]:
    """What rules are learned on: counts of :func:`with_statistics`, mostly a word or a line."""
    s = F.col(stats)
    words = F.greatest(s["n_words"], F.lit(1))
    return {
        "words": s["n_words"].cast("double"),
        "word_length": s["word_chars"] / words,
        "symbols_per_word": s["n_symbols"] / words,
        "repeated_lines": s["n_dup_lines"].cast("double"),
        "repeated_words": s["n_repeat_words"] / words,
    }


def fails_minimum(stats: str = "stats", least_words: int = 50, most_repeated: int = 50) -> Column:
    """Texts of fewer words than ``least_words``, or with more than ``most_repeated`` percent repeated words."""
    s = F.col(stats)
    return (s["n_words"] < least_words) | (100 * s["n_repeat_words"] > most_repeated * s["n_words"])
