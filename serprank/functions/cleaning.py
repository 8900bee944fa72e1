"""Row-level cleaning: one representation of missing values, duplicates, labels and keys.

Every function returns a ``Column`` or maps a ``DataFrame`` to a ``DataFrame`` with
built-in expressions only, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns where 0 is a sentinel for "unknown" in impression logs.
ZERO_MEANS_MISSING = ["prop_review_score", "prop_log_historical_price", "price_usd", "visitor_hist_adr_usd"]

# Rows among which one task looks for copies.
ROWS_PER_TASK = 250_000


def _float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def nan_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Replaces NaN by NULL in floating-point columns (all of them by default).

    Spark orders NaN above every number, so ``NaN > 99`` is true; SQL NULL is the
    single missing marker the rest of the library expects.
    """
    names = list(cols) if cols is not None else _float_columns(df)
    if not names:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in names})


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drops exact repeated rows (NULLs equal, -0.0 equal to 0.0); columns must be of plain types.

    Rows are equal when two 64-bit hashes of all their columns are. So only the hashes
    and the columns that the caller goes on to use are held and shuffled, not the whole
    row. Rows are dealt by their hashes to tasks of about ``ROWS_PER_TASK`` rows, however
    large the table and its files are. A task keeps one row of each set of copies, so a
    row repeated millions of times takes no more memory than any other.
    """
    # A hash passes over NULLs; the flags tell which columns they are in.
    parts = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
    hashes = {f"_hash{seed}": F.xxhash64(F.lit(seed), *parts) for seed in (1, 2)}
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    dealt = df.withColumns(hashes).repartition(tasks, *hashes)
    return dealt.groupBy(*hashes).agg(*[F.max(c).alias(c) for c in df.columns]).select(*df.columns)


def clean_log(df: DataFrame) -> DataFrame:
    """NaN as NULL, then exact repeats once: the view most statistics are defined on."""
    return distinct_rows(nan_to_null(df))


def zero_to_null(df: DataFrame, cols: Iterable[str] = ZERO_MEANS_MISSING) -> DataFrame:
    """Treats 0 as unknown: ``nullif(c, 0)``. Stars keep 0 and get a copy ``prop_starrating_w0`` instead."""
    present = [c for c in cols if c in df.columns]
    out = df.withColumns({c: F.nullif(F.col(c), F.lit(0)) for c in present})
    if "prop_starrating" in df.columns and "prop_starrating_w0" not in df.columns:
        out = out.withColumn("prop_starrating_w0", F.nullif(F.col("prop_starrating"), F.lit(0)))
    return out


def drop_columns(df: DataFrame, names: Iterable[str] = (), prefixes: Iterable[str] = ()) -> DataFrame:
    """Drops named columns and every column starting with one of the prefixes; absent names are ignored."""
    names = set(names)
    prefixes = tuple(prefixes)
    keep = [c for c in df.columns if c not in names and not (prefixes and c.startswith(prefixes))]
    return df.select(*keep)


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Constant fill of NULLs and NaN per column; absent columns are ignored."""
    known = nan_to_null(df, [c for c in _float_columns(df) if c in values])
    return known.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if c in df.columns})


def below_or_false(c: str, threshold: float) -> Column:
    """``c < threshold``, false when c is missing (pandas comparison semantics)."""
    return F.coalesce(F.col(c) < F.lit(threshold), F.lit(False))


def relevance_labels(df: DataFrame, click: str = "click_bool", booking: str = "booking_bool") -> DataFrame:
    """``target_cls`` = click + booking capped at 2 (0 none, 1 click, 2 booking);
    ``relevance_score`` = 4 * booking + click (0, 1, 5; 4 for a booking without click)."""
    return df.withColumns(
        {
            "target_cls": F.least(F.col(click) + F.col(booking), F.lit(2)),
            "relevance_score": F.col(booking) * 4 + F.col(click),
        }
    )


def composite_key(a: str, b: str, base: int = 100_000) -> Column:
    """``a * base + b`` in 64 bits; fails the job if b is outside ``[0, base)``."""
    bcol = F.col(b).cast("long")
    checked = F.when(
        bcol.isNull() | ((bcol >= 0) & (bcol < base)),
        F.col(a).cast("long") * F.lit(base) + bcol,
    ).otherwise(F.raise_error(F.concat(F.lit(f"{b} outside [0, {base}): "), bcol.cast("string"))))
    return checked.cast("long")


def half_precision(c: str | Column) -> Column:
    """Nearest IEEE 754 half-precision value of a double, kept as a double.

    Round half to even on an 11-bit significand; values below 2**-14 are
    subnormal with a fixed step of 2**-24; magnitudes that round above 65504 become
    infinite. NULL, NaN, infinities and zeros pass through.
    """
    x = F.col(c) if isinstance(c, str) else c
    ax = F.abs(x)
    e0 = F.floor(F.log2(ax))
    # log2 can be off by one ulp at powers of two; settle the exponent with exact powers.
    e = F.when(F.pow(F.lit(2.0), e0) > ax, e0 - 1).when(F.pow(F.lit(2.0), e0 + 1) <= ax, e0 + 1).otherwise(e0)
    step = F.pow(F.lit(2.0), F.greatest(e, F.lit(-14)) - 10)
    rounded = F.rint(x / step) * step
    finite = F.when(F.abs(rounded) > 65504.0, F.signum(x) * F.lit(float("inf"))).otherwise(rounded)
    return F.when(x.isNull() | F.isnan(x) | (ax == 0) | (ax == float("inf")), x).otherwise(finite)


def reduce_precision(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Rounds every double column (or the given ones) to half precision, keeping column order."""
    names = list(cols) if cols is not None else _float_columns(df)
    return df.withColumns({c: half_precision(c) for c in names})
