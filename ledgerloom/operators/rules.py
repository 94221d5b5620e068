"""Ordered first-match classification with user-supplied rule packs.

A rule pack is configuration: a few hundred rows that do not grow with the
ledger. It is read once on the driver and turned into one flat ``CASE``
expression, so classifying is a map-only projection that never shuffles. Large
packs are split into chunks of ``CASE`` arms joined by ``coalesce``, which keeps
first-match order exactly.

A rule matches when every filled condition holds:

* ``pattern``: the upper-cased description is LIKE the upper-cased pattern,
  where ``%`` is any run of characters and nothing else is special;
* ``sign``: 1 needs amount > 0, -1 needs amount < 0;
* ``excludes``: none of the listed patterns matches the description;
* ``bank_category``: equals the row's bank category exactly.

A NULL description fails pattern and excludes conditions; a NULL amount fails
sign conditions. A rule without conditions matches every row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LABEL = "UNCLASSIFIED"
CASE_CHUNK = 64


@dataclass(frozen=True)
class Rule:
    rule_id: int
    pack: str
    priority: int
    label: str
    pattern: str | None = None
    sign: int | None = None
    excludes: tuple[str, ...] | None = None
    bank_category: str | None = None

    @property
    def has_condition(self) -> bool:
        return bool(self.pattern is not None or self.sign is not None or self.excludes or self.bank_category is not None)


class RulePackError(ValueError):
    """A rule pack that cannot be applied safely."""


def pattern_problem(pattern: str | None) -> bool:
    """True when a LIKE pattern is empty or uses anything beyond leading/trailing ``%``."""
    if pattern is None:
        return False
    if pattern == "" or "_" in pattern or "\\" in pattern:
        return True
    return "%" in pattern[1:-1]


def rules_from_rows(rows) -> list[Rule]:
    out = []
    for r in rows:
        ex = r["excludes"]
        out.append(
            Rule(
                rule_id=int(r["rule_id"]),
                pack=r["pack"],
                priority=int(r["priority"]),
                label=r["label"],
                pattern=r["pattern"],
                sign=None if r["sign"] is None else int(r["sign"]),
                excludes=None if ex is None else tuple(ex),
                bank_category=r["bank_category"],
            )
        )
    return sorted(out, key=lambda x: (x.priority, x.rule_id))


def load_pack(rules_df: DataFrame, pack: str | None) -> list[Rule]:
    """Read one pack (or every rule when ``pack`` is None) in priority order. Packs are hand-written configuration."""
    df = rules_df if pack is None else rules_df.where(F.col("pack") == F.lit(pack))
    df = df.select("rule_id", "pack", "priority", "pattern", "sign", "excludes", "bank_category", "label")
    return rules_from_rows(df.collect())


def check_pack(rules: list[Rule]) -> None:
    """Refuse a pack that would silently misbehave.

    A rule without conditions matches everything, so anywhere but last it
    hides every later rule; a pattern with ``_``, a backslash or an inner
    ``%`` would not mean what its author expects.
    """
    for i, r in enumerate(rules):
        if not r.has_condition and i != len(rules) - 1:
            raise RulePackError(f"rule {r.rule_id} of pack {r.pack!r} has no condition but is not the last rule")
        bad = [p for p in ([r.pattern] + list(r.excludes or ())) if p is not None and pattern_problem(p)]
        if bad:
            raise RulePackError(f"rule {r.rule_id} of pack {r.pack!r} has an unusable pattern {bad[0]!r}")


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text`` that no content can break out of.

    Ordinary printable text is single-quoted; anything holding a quote, a
    backslash or a control character is written as UTF-8 hex and cast back.
    """
    if text.isprintable() and "'" not in text and "\\" not in text:
        return "'" + text + "'"
    return "CAST(X'" + text.encode("utf-8").hex().upper() + "' AS STRING)"


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def like_upper_sql(upper_text: str, pattern: str) -> str:
    """SQL for ``upper_text`` LIKE ``upper(pattern)`` where only ``%`` is special.

    The common shapes become ``contains`` / ``startswith`` / ``endswith`` /
    equality, which run as tight generated code. Pattern text is upper-cased by
    Spark itself (constant-folded) so both sides use the same case mapping.
    """
    parts = pattern.split("%")

    def up(text: str) -> str:
        return f"upper({sql_string(text)})"

    if len(parts) == 1:
        return f"({upper_text} = {up(pattern)})"
    first, last, middle = parts[0], parts[-1], [p for p in parts[1:-1] if p != ""]
    if len(parts) == 3 and first == "" and last == "":
        return f"contains({upper_text}, {up(parts[1])})"
    if not middle:
        conds = []
        if first:
            conds.append(f"startswith({upper_text}, {up(first)})")
        if last:
            conds.append(f"endswith({upper_text}, {up(last)})")
        if first and last:
            conds.append(f"(length({upper_text}) >= {len(first) + len(last)})")
        return "(" + " AND ".join(conds) + ")" if conds else f"({upper_text} IS NOT NULL)"
    regex = "(?s)^" + ".*".join(re.escape(p.upper()) for p in parts) + "$"
    return f"rlike({upper_text}, {sql_string(regex)})"


def rule_condition_sql(rule: Rule, upper_text: str, amount: str | None, bank_category: str | None) -> str:
    """SQL for the match condition of one rule (NULL counts as no match)."""
    conds: list[str] = []
    if rule.pattern is not None:
        conds.append(like_upper_sql(upper_text, rule.pattern))
    if rule.sign is not None:
        if amount is None or rule.sign not in (1, -1):
            return "false"
        conds.append(f"({amount} > 0)" if rule.sign == 1 else f"({amount} < 0)")
    ex = [e for e in (rule.excludes or ()) if e is not None]
    if ex:
        hits = " OR ".join(like_upper_sql(upper_text, e) for e in ex)
        conds.append(f"({upper_text} IS NOT NULL AND NOT ({hits}))")
    if rule.bank_category is not None:
        if bank_category is None:
            return "false"
        conds.append(f"({bank_category} = {sql_string(rule.bank_category)})")
    if not conds:
        return "true"
    return "(" + " AND ".join(conds) + ")"


def _value_sql(v: object) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return sql_string(v)
    return str(int(v))


def first_match_sql(
    rules: list[Rule],
    upper_text: str,
    amount: str | None,
    bank_category: str | None,
    value: str = "label",
    default: object = DEFAULT_LABEL,
) -> str:
    """SQL giving the ``value`` (``label`` or ``rule_id``) of the first matching rule, else ``default``."""
    live = []
    for r in rules:
        live.append((rule_condition_sql(r, upper_text, amount, bank_category), getattr(r, value)))
        if not r.has_condition:
            break
    dflt = _value_sql(default)
    if value == "rule_id" and default is None:
        dflt = "CAST(NULL AS BIGINT)"
    chunks = []
    for i in range(0, len(live), CASE_CHUNK):
        arms = " ".join(f"WHEN {c} THEN {_value_sql(v)}" for c, v in live[i : i + CASE_CHUNK])
        chunks.append(f"CASE {arms} END")
    if not chunks:
        return dflt
    return "coalesce(" + ", ".join(chunks + [dflt]) + ")"


def first_match(
    rules: list[Rule],
    upper_text: str,
    amount: str | None,
    bank_category: str | None,
    value: str = "label",
    default: object = DEFAULT_LABEL,
) -> Column:
    """Column of the first matching rule's ``value``; arguments name the input columns."""
    return F.expr(
        first_match_sql(
            rules,
            sql_name(upper_text),
            None if amount is None else sql_name(amount),
            None if bank_category is None else sql_name(bank_category),
            value,
            default,
        )
    )


def matching_conditions(
    rules: list[Rule], upper_text: str, amount: str | None, bank_category: str | None
) -> tuple[Column, list[tuple[int, int]]]:
    """Array of the indexes of every distinct rule condition that holds, and ``(index, rule_id)`` pairs.

    Rules with the same conditions (packs often repeat a pattern) share one
    evaluation; conditions that can never hold (a bank category on rows that
    have none) are left out. The array is one primitive array per row, built
    and filtered in generated code (no per-condition allocation, no lambda).
    """
    u = sql_name(upper_text)
    a = None if amount is None else sql_name(amount)
    b = None if bank_category is None else sql_name(bank_category)
    by_condition: dict[str, list[int]] = {}
    for r in rules:
        by_condition.setdefault(rule_condition_sql(r, u, a, b), []).append(r.rule_id)
    live = [(c, ids) for c, ids in by_condition.items() if c != "false"]
    pairs = [(i, rid) for i, (_, ids) in enumerate(live) for rid in ids]
    if not live:
        return F.expr("CAST(array() AS ARRAY<INT>)"), pairs
    arms = ", ".join(f"CASE WHEN {c} THEN {i} ELSE -1 END" for i, (c, _) in enumerate(live))
    return F.expr(f"array_remove(array({arms}), -1)"), pairs


def classify(
    df: DataFrame,
    rules: list[Rule],
    description: str = "description",
    amount: str | None = "amount",
    bank_category: str | None = None,
    out: str = "category",
    default: str = DEFAULT_LABEL,
) -> DataFrame:
    """Add ``out`` holding the first matching rule's label (``default`` when none matches).

    The description is upper-cased once in its own projection so that the
    ``CASE`` arms share it instead of recomputing it per rule.
    """
    check_pack(rules)
    tmp = "__upper_description"
    staged = df.withColumn(tmp, F.upper(F.col(description)))
    label = first_match(rules, tmp, amount, bank_category, default=default)
    return staged.withColumn(out, label).drop(tmp)


def worked_out_once(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with the named columns last, so that a later filter on them doesn't repeat their ``CASE``.

    Spark copies a computed column into filters above it, but not through a generator.
    """
    return df.select(*[c for c in df.columns if c not in names], F.inline(F.array(F.struct(*names))))


def rollup_mapping(rollups_df: DataFrame, rollup: str) -> DataFrame:
    """``category -> target`` for one rollup, the lowest position winning for a repeated category."""
    return (
        rollups_df.where(F.col("rollup") == F.lit(rollup))
        .groupBy("category")
        .agg(F.min_by("target", F.struct("position", "target")).alias("target"))
    )


def load_rollup(rollups_df: DataFrame, rollup: str) -> dict[str, str]:
    return {r["category"]: r["target"] for r in rollup_mapping(rollups_df, rollup).collect()}


def rollup_column(category: Column, mapping: dict[str, str]) -> Column:
    """Map a label through a rollup; unmapped labels pass through unchanged."""
    if not mapping:
        return category
    expr = None
    for k in sorted(mapping):
        expr = F.when(category == F.lit(k), F.lit(mapping[k])) if expr is None else expr.when(category == F.lit(k), F.lit(mapping[k]))
    return expr.otherwise(category)
