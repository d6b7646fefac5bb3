"""Engagement features of videos, for clustering.

Over engaged videos (counters summing to non-zero):

* ``S_i`` is the exact total of counter ``i`` and ``S`` the grand total.
* Shares: ``a_i = x_i / S_i * S`` (0 when ``S_i`` is 0) rescales each counter
  so rare actions weigh more; ``r_i = a_i / sum(a)`` makes them sum to one.
* Emphasis: each share is multiplied by the factor of its band (weak shares
  are suppressed, strong ones boosted), or replaced by the band's constant.
* Features: ``view``, ``(like + coin) / 2``, ``collect``, ``share`` and
  ``(barrage + comment) / 2`` of the emphasised shares, divided by their sum.

The totals are one row and the band table a handful of rows; both are read
to the driver (with a size check) and enter the plan as literals, so the
per-video work is plain column arithmetic without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tagpulse.functions.lineage import work_folder
from tagpulse.functions.records import COUNTERS, RECORD_FIELDS

FEATURES = ("view", "like_coin", "collect", "share", "comment_barrage")

# Band tables larger than this are refused rather than turned into literals.
MAX_BANDS = 1000


@dataclass(frozen=True)
class CounterTotals:
    """Exact column totals ``S_i`` of the seven counters and their sum ``S``."""

    sums: tuple[int, ...]
    total: int

    @classmethod
    def of(cls, sums) -> CounterTotals:
        whole = tuple(map(int, sums))
        return cls(whole, sum(whole))


@dataclass(frozen=True)
class Band:
    lower_excl: float | None
    upper_incl: float | None
    factor: float
    constant: int


def _exact_sums() -> list[Column]:
    """The seven counter sums, which may exceed a bigint."""
    return [F.coalesce(F.sum(F.col(c).cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)").alias(c) for c in COUNTERS]


def counter_sums(engaged: DataFrame) -> DataFrame:
    """One row: the seven exact counter sums and ``total``, as decimals."""
    total = sum((F.col(c) for c in COUNTERS[1:]), F.col(COUNTERS[0]))
    return engaged.agg(*_exact_sums()).select(*COUNTERS, total.cast("decimal(38,0)").alias("total"))


def counter_totals(engaged: DataFrame) -> DataFrame:
    """:func:`counter_sums` as bigints."""
    return counter_sums(engaged).select(*[F.col(c).cast("bigint").alias(c) for c in (*COUNTERS, "total")])


def collect_totals(engaged: DataFrame) -> CounterTotals:
    """The totals as numbers of the driver program (one row)."""
    return CounterTotals.of(engaged.agg(*_exact_sums()).first())


def store_engaged(engaged: DataFrame, *carried: str) -> tuple[DataFrame, CounterTotals]:
    """``(av_num, record, counters, carried)`` of every row, written to the
    shared work folder, with the totals that were added up on the way.

    So a plan that needs the totals first and the rows afterwards parses them
    once.  ``record`` is a hash of the whole record; see
    :func:`train_test_split`.
    """
    path = f"{work_folder(engaged.sparkSession, 'engaged')}/rows"
    sums = Observation()
    kept = engaged.select("av_num", record_hash(engaged).alias("record"), *COUNTERS, *carried)
    kept.observe(sums, *_exact_sums()).write.parquet(path)
    return engaged.sparkSession.read.parquet(path), CounterTotals.of(sums.get[c] for c in COUNTERS)


def counter_rates(sums: DataFrame) -> DataFrame:
    """``rate_<counter> = S / S_i`` as double; null when ``S_i`` is 0."""
    return sums.select(
        *[F.try_divide(F.col("total").cast("double"), F.col(c).cast("double")).alias("rate_" + c) for c in COUNTERS]
    )


def engagement_shares(engaged: DataFrame, totals: CounterTotals, keep: tuple[str, ...] = ("av_num",)) -> DataFrame:
    """``keep`` columns plus ``r_<counter>``: rescaled shares summing to one
    (all null when every rescaled counter is 0)."""
    scaled = []
    for c, s in zip(COUNTERS, totals.sums):
        if s == 0:
            scaled.append(F.lit(0.0).alias("a_" + c))
        else:
            scaled.append((F.col(c).cast("double") / F.lit(float(s)) * F.lit(float(totals.total))).alias("a_" + c))
    step = engaged.select(*keep, *scaled)
    denom = None
    for c in COUNTERS:
        denom = F.col("a_" + c) if denom is None else denom + F.col("a_" + c)
    step = step.withColumn("_denom", denom)
    return step.select(
        *keep,
        *[
            F.when(F.col("_denom") != 0, F.col("a_" + c) / F.col("_denom")).alias("r_" + c)
            for c in COUNTERS
        ],
    )


def read_bands(bands: DataFrame) -> list[Band]:
    """The emphasis bands of a band table, in band order."""
    rows = (
        bands.select("band", "lower_excl", "upper_incl", "factor", "constant")
        .orderBy("band")
        .limit(MAX_BANDS + 1)
        .collect()
    )
    if len(rows) > MAX_BANDS:
        raise ValueError(f"more than {MAX_BANDS} emphasis bands")
    return [Band(r["lower_excl"], r["upper_incl"], float(r["factor"]), int(r["constant"])) for r in rows]


def _band_value(share: Column, bands: list[Band], mode: str) -> Column:
    out = None
    for b in bands:
        cond = F.lit(True)
        if b.lower_excl is not None:
            cond = cond & (share > F.lit(float(b.lower_excl)))
        if b.upper_incl is not None:
            cond = cond & (share <= F.lit(float(b.upper_incl)))
        value = share * F.lit(b.factor) if mode == "scale" else F.lit(b.constant).cast("bigint")
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out if out is not None else F.lit(None)


def emphasize(shares: DataFrame, bands: list[Band], mode: str = "scale", keep: tuple[str, ...] = ("av_num",)) -> DataFrame:
    """``e_<counter>`` from ``r_<counter>``: the share times its band's factor
    (``mode="scale"``) or the band's constant (``mode="constant"``).  Null
    shares stay null."""
    if mode not in ("scale", "constant"):
        raise ValueError("mode must be 'scale' or 'constant'")
    return shares.select(*keep, *[_band_value(F.col("r_" + c), bands, mode).alias("e_" + c) for c in COUNTERS])


def engagement_features(emphasized: DataFrame, keep: tuple[str, ...] = ("av_num",)) -> DataFrame:
    """The five features from emphasised shares, divided by their sum; all
    null when that sum is 0 or the shares are null."""
    e = {c: F.col("e_" + c) for c in COUNTERS}
    raw = {
        "view": e["view"],
        "like_coin": (e["like"] + e["coin"]) / F.lit(2.0),
        "collect": e["collect"],
        "share": e["share"],
        "comment_barrage": (e["barrage"] + e["comment"]) / F.lit(2.0),
    }
    step = emphasized.select(*keep, *[v.alias("_" + k) for k, v in raw.items()])
    denom = None
    for k in FEATURES:
        denom = F.col("_" + k) if denom is None else denom + F.col("_" + k)
    step = step.withColumn("_denom", denom)
    shares = [F.when(F.col("_denom") != 0, F.col("_" + k) / F.col("_denom")).alias(k) for k in FEATURES]
    # A one-row generator: filters on the features stay behind it, so the
    # optimizer doesn't work the whole formula out anew for each of them.
    return step.select(*keep, F.inline(F.array(F.struct(*shares))))


def features_of(engaged: DataFrame, totals: CounterTotals, bands: list[Band], keep: tuple[str, ...] = ("av_num",)) -> DataFrame:
    """Shares, emphasis and features in one chain of projections."""
    shares = engagement_shares(engaged, totals, keep)
    return engagement_features(emphasize(shares, bands, "scale", keep), keep)


def record_hash(videos: DataFrame) -> Column:
    """A hash of all record fields that ``videos`` has."""
    return F.xxhash64(*(c for c in RECORD_FIELDS if c in videos.columns))


# Copies of a row that are numbered in one array.
COPIES_AT_ONCE = 1 << 16


def train_test_split(df: DataFrame, seed: int, train_weight: float = 8.0, test_weight: float = 1.0) -> DataFrame:
    """Add ``part``: 'train' with probability 8/9, else 'test'.

    Equal rows are counted first and then numbered, and each copy has a draw of
    its own: a hash of the seed, the record and the copy's number.  So a record
    may repeat any number of times, and the split doesn't depend on how the
    rows are stored or partitioned.  If ``df`` has a column ``record`` with the
    record's hash, the other columns needn't hold the whole record.
    """
    p_train = train_weight / (train_weight + test_weight)
    record = F.col("record") if "record" in df.columns else record_hash(df)
    draw = F.pmod(F.xxhash64(F.lit(seed), record, "_copy"), F.lit(1 << 53)) / float(1 << 53)
    before = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1, F.lit(COPIES_AT_ONCE).cast("bigint")))
    last = F.least(F.col("_copies"), F.col("_before") + COPIES_AT_ONCE)
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_before", before)
        .withColumn("_copy", F.explode(F.sequence(F.col("_before") + 1, last)))
        .select(*df.columns, F.when(draw < p_train, "train").otherwise("test").alias("part"))
    )
