"""What the raw tables hold although nobody declared it: frequent values, keys and dependent columns."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import ratio_half_up

MIN_SHARE_PCT = 1
# Counters per column of the first pass; a column has at most 100 / MIN_SHARE_PCT frequent values.
COUNTERS = 4096
# Rows from which the search for keys takes its first guesses.
FIRST_ROWS = 5000
# Of the groups of rows that agree on a guess's columns, one in so many is looked at before all of them are.
FIRST_SHARE = 64


def frequent_values(table: DataFrame, name: str, min_share_pct: int = MIN_SHARE_PCT) -> DataFrame:
    """Every value that fills at least ``min_share_pct`` percent of a column's rows, null included, with its exact count.

    The first pass counts hashed values, a fixed number of counters per column.  A counter below the share holds no frequent
    value, so the second pass counts only the values of the few others, whatever number of different values a column has.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])
    values = table.select(F.inline(cells)).withColumn("counter", F.pmod(F.xxhash64("value"), F.lit(COUNTERS)))
    total = table.agg(F.count("*").alias("total"))
    counted = values.groupBy("column_name", "counter").agg(F.count("*").alias("held")).join(F.broadcast(total))
    full = counted.where(F.col("held") * 100 >= F.col("total") * min_share_pct).select("column_name", "counter", "total")
    # At most 100 / min_share_pct counters per column are that full.
    found = values.join(F.broadcast(full), ["column_name", "counter"]).groupBy("column_name", "value").agg(
        F.count("*").alias("count"), F.first("total").alias("total"))
    return found.where(F.col("count") * 100 >= F.col("total") * min_share_pct).select(
        F.lit(name).alias("table_name"), "column_name", "value", "count",
        ratio_half_up(F.col("count") * 100, F.col("total"), 2, "decimal(9,2)").alias("share_pct"))


# A set of columns, and the column that it determines or None for a key.
Rule = tuple[tuple[str, ...], str | None]


class Evidence:
    """A few rows of a table that rule out keys and dependencies."""

    def __init__(self, columns: Sequence[str]):
        self.columns, self.rows = list(columns), set()

    def add(self, rows) -> None:
        self.rows |= {tuple(r) for r in rows}
        frame = pd.DataFrame(list(self.rows), columns=self.columns, dtype=object)
        self.codes = {c: pd.factorize(frame[c])[0] for c in self.columns}  # -1 for null

    def rules_out(self, rule: Rule) -> bool:
        """Whether two of the rows contradict the rule; rows with a null in one of its columns do not count."""
        given, determined = rule
        used = [self.codes[c] for c in given] + ([] if determined is None else [self.codes[determined]])
        known = np.logical_and.reduce([c >= 0 for c in used])
        group = np.zeros(known.sum(), np.int64)
        for c in given:
            group = np.unique(group * (len(self.rows) + 1) + self.codes[c][known], return_inverse=True)[1]
        groups = len(np.unique(group))
        if determined is None:
            return groups < len(group)
        return groups < len(np.unique(group * (len(self.rows) + 1) + self.codes[determined][known]))


def smallest_sets(columns: Sequence[str], fails) -> Iterator[tuple[str, ...]]:
    """Sets of columns that do not fail and have no smaller part that does not fail either."""
    found: list[set[str]] = []
    for size in range(1, len(columns) + 1):
        for some in combinations(columns, size):
            if not any(part <= set(some) for part in found) and not fails(some):
                found.append(set(some))
                yield some


def rule_cells(table: DataFrame, rules: dict[int, Rule], seed: int, *more: str) -> DataFrame:
    """(rule, given, value) for each row and each numbered rule that it bears on, as 64-bit hashes.

    ``value`` stands for the determined column, or for the whole row if the rule is a key.  ``more`` may name ``row``, the
    array of all values.
    """
    place = {c: i for i, c in enumerate(table.columns)}
    hashes = [F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(seed), c)).alias(f"h{i}") for c, i in place.items()]
    whole = F.xxhash64(*[F.coalesce(f"h{i}", F.lit(0)) for i in place.values()])

    def cell(number: int, given: tuple[str, ...], determined: str | None) -> Column:
        parts = [F.col(f"h{place[c]}") for c in given]
        known = functools.reduce(Column.__and__, [c.isNotNull() for c in parts])
        return F.struct(F.lit(number).alias("rule"), F.when(known, F.xxhash64(*parts)).alias("given"),
                        (whole if determined is None else F.col(f"h{place[determined]}")).alias("value"))

    cells = F.array(*[cell(number, *rule) for number, rule in rules.items()])
    return (table.select(*hashes, F.array(*table.columns).alias("row")).select(*more, F.inline(cells))
            .where("given is not null and value is not null"))


def agreeing_groups(table: DataFrame, rules: dict[int, Rule], share: int = 1, seed: int = 0) -> DataFrame:
    """Per rule and group of rows that agree on its columns, the least and the greatest hash of what the rule determines."""
    return (rule_cells(table, rules, seed).where(F.pmod("given", F.lit(share)) == 0)
            .groupBy("rule", "given").agg(F.min("value").alias("low"), F.max("value").alias("high")))


def check_rules(table: DataFrame, rules: Sequence[Rule], share: int = 1, seed: int = 0) -> dict[Rule, list | None]:
    """For each rule, two rows that contradict it, an empty list if none do, or ``None`` if no row bears on it.

    A row costs each rule a few numbers however wide it is, and rows that agree are combined before the shuffle.  The two
    rows found are compared in full; if only their hashes were equal, the rule is checked again with other hashes.  With a
    ``share`` above 1, only one in so many groups of agreeing rows is looked at.
    """
    numbered = dict(enumerate(rules))
    against = F.when(F.col("low") != F.col("high"), F.struct("given", "low", "high"))
    found = {r["rule"]: r["against"] for r in agreeing_groups(table, numbered, share, seed)
             .groupBy("rule").agg(F.min(against).alias("against")).collect()}
    out = {rule: [] if i in found else None for i, rule in numbered.items()}
    broken = {i: pair for i, pair in found.items() if pair}
    if not broken:
        return out
    wanted = table.sparkSession.createDataFrame(
        [(i, pair["given"], pair[side]) for i, pair in broken.items() for side in ("low", "high")], "rule int, given long, value long")
    pairs: dict[int, list] = {i: [] for i in broken}
    for r in (rule_cells(table, {i: rules[i] for i in broken}, seed, "row").join(F.broadcast(wanted), ["rule", "given", "value"])
              .groupBy("rule", "value").agg(F.min("row").alias("row")).collect()):
        pairs[r["rule"]].append(r["row"])
    by_chance = []
    for i, (one, other) in pairs.items():
        if all(one[k] == other[k] for k in map(table.columns.index, rules[i][0])):
            out[rules[i]] = [one, other]
        else:
            by_chance.append(rules[i])
    return out | (check_rules(table, by_chance, share, seed + 1) if by_chance else {})


def keys_and_dependencies(table: DataFrame, first_rows: int = FIRST_ROWS) -> list[Rule]:
    """All minimal keys of a table, and all minimal sets without a key that determine another column.

    Guesses come from a few rows; each is then checked against the whole table.  Rows that contradict a guess join the few, and
    the search goes on until the table contradicts none.  The first rows therefore decide how long it takes, not what
    it finds.  Exact repeats of a row do not count, and rows with a null in a rule's columns are left out of its check.  The
    number of sets doubles with every column, so this is for tables of some twenty columns at most.
    """
    texts = table.select([F.col(c).cast("string").alias(c) for c in table.columns])
    evidence = Evidence(table.columns)
    evidence.add(texts.limit(first_rows).collect())
    holds: set[Rule] = set()
    unsupported: list[Rule] = []

    def fails(rule: Rule) -> bool:
        return rule not in holds and (evidence.rules_out(rule) or any(
            set(given) <= set(rule[0]) and determined == rule[1] for given, determined in unsupported))

    def settled(guess) -> list[Rule]:
        while True:
            rules = list(guess())
            unchecked = [rule for rule in rules if rule not in holds]
            if not unchecked:
                return rules
            found = check_rules(texts, unchecked, FIRST_SHARE)
            if not any(found.values()):  # most wrong guesses have shown by now, and cost little
                found = check_rules(texts, unchecked)
                holds.update(rule for rule, against in found.items() if against == [])
                unsupported.extend(rule for rule, against in found.items() if against is None)
            evidence.add(row for against in found.values() for row in against or [])

    keys = settled(lambda: ((some, None) for some in smallest_sets(table.columns, lambda s: fails((s, None)))))
    key_sets = [set(k) for k, _ in keys]

    def dependencies() -> Iterator[Rule]:
        for determined in table.columns:
            others = [c for c in table.columns if c != determined]
            for some in smallest_sets(others, lambda s: any(k <= set(s) for k in key_sets) or fails((s, determined))):
                yield some, determined

    return keys + settled(dependencies)
