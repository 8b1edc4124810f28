"""Row rules, the issue list and duplicate-key detection.

A :class:`Rule` is an issue code plus a boolean column that is true when a row
fails it.  Rules are plain Spark expressions, so a whole rule set evaluates in
one projection inside whole-stage code generation.  The one rule that needs
more than the row itself is the duplicate-key rule: every occurrence of a key
after the first fails, where "first" is the row that sorts first by the other
columns.  :func:`flag_repeated_keys` computes that flag without a window over
the key, so a key that holds a large share of the table (NULL, ``''``, a
flood of re-sent rows) never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name of the boolean column set by flag_repeated_keys.
REPEAT_FLAG = "_repeated_key"
# Hashes of repeated keys are kept as bits of at most 2 ** 20 words of 64 bits.
REPEAT_WORD_BITS = 20

Expr = Column | str
# Persists a DataFrame that several jobs will read, or leaves it as it is.
Keep = Callable[[DataFrame], DataFrame]


def sql_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value) -> str:
    """A Python value as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def _column(expr: Expr) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


@dataclass(frozen=True)
class Rule:
    """One row rule.

    ``failed`` is true when the row breaks the rule; NULL counts as passing.
    When ``value`` is given the issue text carries it as ``CODE:<value>``,
    with ``None`` for NULL.  Both are Spark SQL text (what the built-in checks
    produce, so a whole rule set becomes one expression) or a ``Column``.
    """

    code: str
    failed: Expr
    value: Expr | None = None
    # The column to repair, and the accepted value that its own stands for, or NULL, as SQL text.
    column: str | None = None
    repair: str | None = None

    def _is_text(self) -> bool:
        return isinstance(self.failed, str) and (self.value is None or isinstance(self.value, str))

    def fired_sql(self) -> str:
        return f"coalesce(({self.failed}), false)"

    def issue_sql(self) -> str:
        if self.value is None:
            text = sql_literal(self.code)
        else:
            text = f"concat({sql_literal(self.code + ':')}, coalesce(CAST(({self.value}) AS STRING), 'None'))"
        return f"CASE WHEN {self.fired_sql()} THEN {text} END"

    def fired(self) -> Column:
        if isinstance(self.failed, str):
            return F.expr(self.fired_sql())
        return F.coalesce(self.failed, F.lit(False))

    def issue(self) -> Column:
        if self._is_text():
            return F.expr(self.issue_sql())
        if self.value is None:
            text = F.lit(self.code)
        else:
            text = F.concat(F.lit(self.code + ":"), F.coalesce(_column(self.value).cast("string"), F.lit("None")))
        return F.when(self.fired(), text)


def is_missing(col: str) -> str:
    """NULL or the empty string; a blank ``' '`` is present."""
    return f"coalesce({sql_name(col)}, '') = ''"


def check_duplicate(code: str, flag: str = REPEAT_FLAG) -> Rule:
    """Fails on every occurrence of a key after the first (see flag_repeated_keys)."""
    return Rule(code, sql_name(flag))


def check_required(col: str, code: str) -> Rule:
    """Fails on NULL or ``''``."""
    return Rule(code, is_missing(col))


def check_domain(col: str, allowed: Sequence, code: str) -> Rule:
    """Fails on values outside ``allowed``, NULL included; the code carries the value.

    Text that is an accepted value but for the case of A to Z and outer white
    space can be repaired.
    """
    c = sql_name(col)
    values = ", ".join(sql_literal(v) for v in allowed)
    rule = Rule(code, f"NOT coalesce({c} IN ({values}), false)", value=c)
    if not all(isinstance(v, str) for v in allowed):
        return rule
    meant = f"translate(btrim({c}, ' \\t\\r\\n'), {sql_literal(ascii_uppercase)}, {sql_literal(ascii_lowercase)})"
    cases = " ".join(f"WHEN {sql_literal(v.lower())} THEN {sql_literal(v)}" for v in allowed)
    return replace(rule, column=col, repair=f"CASE {meant} {cases} END")


def check_lower_bound(col: str, bound, code: str, strict: bool = True) -> Rule:
    """Fails on NULL and on values ``<= bound`` (``strict``) or ``< bound``."""
    c = sql_name(col)
    return Rule(code, f"{c} IS NULL OR {c} {'<=' if strict else '<'} {sql_literal(bound)}")


def check_range(col: str, lo, hi, code: str) -> Rule:
    """Fails on values outside ``[lo, hi]``; NULL passes."""
    c = sql_name(col)
    return Rule(code, f"{c} < {sql_literal(lo)} OR {c} > {sql_literal(hi)}")


def check_column_order(smaller: str, larger: str, code: str, allow_equal: bool) -> Rule:
    """Fails when both columns are non-NULL and non-zero and ``smaller`` is not below ``larger``.

    With ``allow_equal`` equality passes (copay may equal retail); without it
    equality fails (cost may not equal price).
    """
    a, b = sql_name(smaller), sql_name(larger)
    return Rule(code, f"{a} <> 0 AND {b} <> 0 AND {a} {'>' if allow_equal else '>='} {b}")


def check_not_future(col: str, as_of: datetime, code: str) -> Rule:
    """Fails on times after ``as_of``; NULL passes."""
    return Rule(code, f"{sql_name(col)} > {sql_literal(as_of)}")


def age_in_years(birth: str, as_of_day: date) -> str:
    """Whole years of 365 days from ``birth`` to ``as_of_day``."""
    return f"floor(datediff({sql_literal(as_of_day)}, {sql_name(birth)}) / 365)"


def check_age(col: str, as_of_day: date, underage_code: str, invalid_code: str,
              missing_code: str, lo: int = 18, hi: int = 120) -> list[Rule]:
    """Under ``lo`` years (future births too), over ``hi`` years, and missing."""
    age = age_in_years(col, as_of_day)
    return [
        Rule(underage_code, f"{age} < {lo}"),
        Rule(invalid_code, f"{age} > {hi}"),
        Rule(missing_code, f"{sql_name(col)} IS NULL"),
    ]


def check_id_format(col: str, prefix: str, length: int, code: str) -> Rule:
    """Fails unless the id starts with ``prefix`` (case-sensitive) and has ``length`` characters.

    NULL passes; digits are not checked.
    """
    c = sql_name(col)
    return Rule(code, f"NOT (startswith({c}, {sql_literal(prefix)}) AND char_length({c}) = {length})", value=c)


def check_flag(col: str, code: str) -> Rule:
    """Fails unless the value is exactly ``Y`` or ``N``."""
    return check_domain(col, ("Y", "N"), code)


def issues_column(rules: Sequence[Rule]) -> Column:
    """All failed codes of a row, in rule order; empty when the row passes."""
    if all(r._is_text() for r in rules):
        return F.expr("array_compact(array(" + ", ".join(r.issue_sql() for r in rules) + "))")
    return F.array_compact(F.array(*[r.issue() for r in rules]))


def any_failed(rules: Sequence[Rule]) -> Column:
    """True when at least one rule fails."""
    if all(isinstance(r.failed, str) for r in rules):
        return F.expr(" OR ".join(r.fired_sql() for r in rules) or "false")
    out = F.lit(False)
    for r in rules:
        out = out | r.fired()
    return out


def sort_key(columns: Sequence[str]) -> Column:
    """A struct ordering rows by ``columns`` ascending with NULLs last.

    Each column contributes an is-NULL flag (false sorts first) and its value.
    Text compares by code point (UTF-8 bytes), numbers and times by value.
    """
    fields = ", ".join(f"isnull({sql_name(c)}) AS n{i}, {sql_name(c)} AS v{i}" for i, c in enumerate(columns))
    return F.expr(f"struct({fields})")


def _full_order(df: DataFrame, key: str, order_by: Sequence[str] | None) -> list[str]:
    """All columns in sorting order: ``order_by`` (default: all but the key), then the rest.

    With every column in it, equal ranks mean identical rows.
    """
    order = list(order_by) if order_by is not None else [c for c in df.columns if c != key]
    return order + [c for c in df.columns if c not in order]


def _unpacked(struct: str, order: Sequence[str], columns: Sequence[str]) -> list[Column]:
    """The columns of a row packed by ``sort_key(order)``."""
    position = {c: i for i, c in enumerate(order)}
    return [F.col(f"{struct}.v{position[c]}").alias(c) for c in columns]


def first_rows(df: DataFrame, key: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first row of each key, in the order of :func:`flag_repeated_keys`.

    One ``min`` per key, partially aggregated on the map side, so a key that
    holds a large share of the table sends one row per task.
    """
    order = _full_order(df, key, order_by)
    best = df.groupBy(F.col(key).alias("_key")).agg(F.min(sort_key(order)).alias("_first"))
    return best.select(*_unpacked("_first", order, df.columns))


@contextmanager
def kept_frames() -> Iterator[Keep]:
    """A function that persists DataFrames until the ``with`` block ends."""
    frames: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        frames.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return frames[-1]

    try:
        yield keep
    finally:
        for df in reversed(frames):
            df.unpersist()


def as_is(df: DataFrame) -> DataFrame:
    """Keeps nothing: the DataFrame is computed whenever it is read."""
    return df


def mark_possible_repeats(df: DataFrame, key: str, flag: str = REPEAT_FLAG, keep: Keep = as_is) -> DataFrame:
    """Add ``flag``: true on every row whose key occurs more than once, and on few others.

    Only 8-byte hashes of the keys are shuffled.  Those that repeat become
    bits of ``2 ** REPEAT_WORD_BITS`` words at most, some tens of megabytes
    however large the table is, so they can be broadcast.  Each sets three bits
    of its word, so that few other keys find all of theirs set even where
    millions of keys repeat.  A row with a bit that is not set has a key of its
    own for certain.  Rows without a key are not counted and may have any flag.
    ``df`` is read twice and must give the same rows.  ``keep`` is applied to
    the words.
    """
    def word(hashed: str) -> str:
        return f"shiftrightunsigned({hashed}, {64 - REPEAT_WORD_BITS})"

    def bits(hashed: str) -> str:
        return " | ".join(f"shiftleft(1L, CAST(shiftrightunsigned({hashed}, {start}) & 63 AS INT))" for start in (0, 6, 12))

    hashed = f"xxhash64({sql_name(key)})"
    repeated = (df.where(f"NOT {is_missing(key)}").groupBy(F.expr(hashed).alias("_hash"))
                .agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1"))
    words = keep(repeated.groupBy(F.expr(word("_hash")).alias("_word")).agg(
        F.expr(f"bit_or({bits('_hash')})").alias("_bits")))
    marked = df.join(F.broadcast(words), F.expr(word(hashed)) == F.col("_word"), "left")
    return marked.withColumn(flag, F.expr(f"coalesce((~_bits & ({bits(hashed)})) = 0, false)")).drop("_word", "_bits")


def flag_repeated_keys(df: DataFrame, key: str, order_by: Sequence[str] | None = None,
                       flag: str = REPEAT_FLAG, keep: Keep = as_is) -> DataFrame:
    """Add ``flag``: true on every row whose key already occurred on an earlier row.

    NULL and ``''`` are key values like any other.  Rows of one key are ordered
    by ``order_by`` (default: every other column in schema order) ascending,
    NULLs last; the first is not flagged, all later ones are, whether or not
    the first row is otherwise valid.  Of several exact copies of the first
    row exactly one is unflagged.  One row comes out per row in.

    Nearly all keys occur once, and their rows pass straight from the scan:
    only hashes of their keys are shuffled (:func:`mark_possible_repeats`).
    The others are labelled by :func:`_label_repeats`.  ``df`` is read more
    than once and must give the same rows.

    A job that reads the result several times can pass the ``keep`` of
    :func:`kept_frames`.  It holds what was shuffled, so that only the scan is
    repeated and rows with a key of their own are never stored.
    """
    marked = mark_possible_repeats(df, key, flag, keep)
    # Rows without a key are repeats of each other, but their marks say nothing.
    shared = F.expr(f"{sql_name(flag)} OR {is_missing(key)}")
    alone = marked.where(~shared).withColumn(flag, F.lit(False))
    return alone.unionByName(keep(_label_repeats(marked.where(shared).drop(flag), key, order_by, flag)))


def _label_repeats(df: DataFrame, key: str, order_by: Sequence[str] | None, flag: str) -> DataFrame:
    """:func:`flag_repeated_keys` for rows whose keys mostly repeat.

    The plan never gathers the rows of one key in one task:

    1. Exact copies within one input partition are folded into one row with
       their number.  The partition stays part of the group, so a flood of
       copies remains spread over as many groups as partitions held it.
    2. Per key, a partially aggregated ``min`` finds the first group; only
       keys with more than one row are kept.
    3. Every group is labelled against its key's first group and unfolded.
       Spark picks the join by the measured size of the repeated keys, and
       adaptive execution splits a hot key over tasks.

    The input is scanned once where Spark reuses the exchange of step 1.
    """
    order = _full_order(df, key, order_by)
    groups = (df.select(sort_key(order).alias("_row"), F.spark_partition_id().alias("_part"))
              .groupBy("_row", "_part").agg(F.count(F.lit(1)).alias("_copies")))
    key_value = F.col(f"_row.v{order.index(key)}")
    group = F.struct("_row", "_part")
    firsts = (groups.groupBy(key_value.alias("_key"))
              .agg(F.min(group).alias("_first"), F.sum("_copies").alias("_rows"))
              .where("_rows > 1").select("_key", "_first"))
    labelled = groups.join(firsts, key_value.eqNullSafe(F.col("_key")), "left")
    is_first = F.col("_first").isNull() | (group == F.col("_first"))
    unfolded = labelled.select("_row", is_first.alias("_is_first"), F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    return unfolded.select(*_unpacked("_row", order, df.columns), (~F.col("_is_first") | (F.col("_copy") > 1)).alias(flag))


def annotate_issues(df: DataFrame, rules: Sequence[Rule], issues: str = "issues",
                    drop: Sequence[str] = (REPEAT_FLAG,)) -> DataFrame:
    """Add the ``issues`` array (all failed codes in rule order) and drop helper columns."""
    out = df.withColumn(issues, issues_column(rules))
    present = [c for c in drop if c in out.columns]
    return out.drop(*present) if present else out


def repair_issues(annotated: DataFrame, rules: Sequence[Rule], issues: str = "issues", repaired: str = "repaired") -> DataFrame:
    """Put accepted values in place of those that stand for them, and take their codes off the issues.

    All other issues stay as they were judged, that of a repeated key too.
    ``repaired`` is true on rows that have lost their last issue by it.
    """
    offers = {r: F.expr(f"{r.fired_sql()} AND ({r.repair}) IS NOT NULL") for r in rules if r.repair}
    # Found before any value changes: names inside the filter below would mean the new values.
    mended = annotated.withColumn("_mended", F.array_compact(F.array(*[F.when(applies, r.code) for r, applies in offers.items()])))
    left = F.filter(issues, lambda issue: ~F.array_contains("_mended", F.substring_index(issue, ":", 1)))
    return mended.withColumns({
        **{r.column: F.when(applies, F.expr(r.repair)).otherwise(F.col(r.column)) for r, applies in offers.items()},
        issues: left, repaired: (F.size(issues) > 0) & (F.size(left) == 0)}).drop("_mended")


def split_valid_rejected(annotated: DataFrame, issues: str = "issues") -> tuple[DataFrame, DataFrame]:
    """Valid rows (columns as input, without ``issues``) and rejected rows (with ``issues``)."""
    valid = annotated.where(F.size(issues) == 0).drop(issues)
    rejected = annotated.where(F.size(issues) > 0)
    return valid, rejected
