"""The deadband that steadies a scale's reading.

A reading within ``anchor +/- band`` (edges included) is shown as the
anchor; any other reading (NULL included) is shown as read and becomes the
new anchor. An anchor that is NULL or negative reads back as 0, because the
stored anchor is folded out of settings together with other items.

Over a whole history this is a sequential scan: each output depends on the
last *accepted* reading, which no window frame can express. It is run in
parallel anyway, exactly, and without giving a busy scale to one task:

1. Readings are cut into chunks by scale and time (a month of one scale). The
   cut depends on the readings alone, so it is the same on every run and a
   lost task can be repeated at any time.
2. Each chunk is summarised as a function "incoming anchor -> outgoing
   anchor". Only the chunk's prefix can depend on the incoming anchor: the
   first out-of-band reading is a new running maximum or minimum, and once
   the prefix spans more than ``2 * band`` some reading must leave any band.
   So the summary is a short list of (reading, outgoing anchor if the scan
   first changes there) - at most ``2 * band + 3`` entries for integer
   weights, whatever the chunk size.
3. Summaries are folded over spans of chunks, the spans of a scale are chained
   to find each one's incoming anchor, and then the chunks inside each span.
   No task sees more than one scale's spans or one span's chunks at a time.
4. Every chunk is replayed in parallel from its incoming anchor.

Tasks hold one Arrow batch at a time. Inside it, each reading's next
out-of-band reading is found for all readings at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from tarewise.sources.schemas import SCALE_KEY

# A scale sends a reading a second at most, so a task holds a month of it with ease;
# shorter chunks only add summaries.
HOUR, MONTH = 3600, 30 * 86400
CHUNKS_PER_SPAN = 256
# Tasks sort their readings, so their memory grows with these.
READINGS_PER_TASK = 500_000
# Stands for a NULL weight: it lies outside every band.
_MISSING = 1 << 61
# Stands for a NULL band: nothing lies inside it.
_NO_BAND = -1

Records = list[tuple[int, int]]


def effective_anchor(anchor: int | None) -> int:
    """A stored anchor as it reads back: NULL or negative is 0."""
    return anchor if anchor is not None and anchor > 0 else 0


def in_band(reading: int | None, anchor: int, band: int | None) -> bool:
    return reading is not None and band is not None and anchor - band <= reading <= anchor + band


def stabilize_weight(snapshot: DataFrame, config: DataFrame) -> DataFrame:
    """Deadband of each scale's current reading against the one stored anchor.

    Every scale is compared with the same stored anchor independently and
    nothing is written (see ``save_anchor``). A NULL reading, band or anchor
    leaves the band. ``config`` is the one-row scale configuration.
    """
    j = snapshot.crossJoin(F.broadcast(config.select("band", "anchor")))
    raw = F.col("weight")
    inside = F.coalesce(raw.between(F.col("anchor") - F.col("band"), F.col("anchor") + F.col("band")), F.lit(False))
    keep = [c for c in snapshot.columns if c != "weight"]
    return j.select(
        *keep,
        raw.alias("raw_weight"),
        F.when(inside, F.col("anchor")).otherwise(raw).alias("weight"),
        (~inside).alias("anchor_changed"),
    )


# --- one batch of readings ---------------------------------------------------------


def _first_outside(weights: np.ndarray, anchors: np.ndarray, at: np.ndarray, ends: np.ndarray, band: int) -> np.ndarray:
    """For each anchor, the first position from ``at`` on whose weight leaves its band, or ``ends`` if none before that does."""
    longest = int((ends - at).max(initial=0))
    highs, lows = [weights], [weights]
    while 1 << len(highs) <= longest:
        half = 1 << (len(highs) - 1)
        highs.append(np.maximum(highs[-1][:-half], highs[-1][half:]))
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    at = at.copy()
    for k in reversed(range(len(highs))):
        fits = np.flatnonzero(at + (1 << k) <= ends)
        start, anchor = at[fits], anchors[fits]
        inside = (highs[k][start] <= anchor + band) & (lows[k][start] >= anchor - band)
        at[fits[inside]] += 1 << k
    return at


class _Runs:
    """The readings of one batch in runs of one chunk each, with the change that follows each reading's acceptance."""

    def __init__(self, weights: np.ndarray, starts: np.ndarray, band: int):
        self.weights, self.starts, self.band = weights, starts, band
        self.sizes = np.diff(starts, append=len(weights))
        self.ends = np.repeat(starts + self.sizes, self.sizes)
        self.anchors = np.where(weights == _MISSING, 0, np.maximum(weights, 0))
        self.next = _first_outside(weights, self.anchors, np.arange(len(weights)) + 1, self.ends, band)

    def summaries(self) -> list[Records]:
        """Each run's outgoing anchor by the reading at which the incoming one is first left."""
        last = np.where(self.next == self.ends, np.arange(len(self.next)), self.next)
        while not np.array_equal(further := last[last], last):
            last = further
        # Running extremes of each run, on ranks shifted apart from run to run.
        values, rank = np.unique(self.weights, return_inverse=True)
        shift = np.repeat(np.arange(len(self.starts)), self.sizes) * len(values)
        high = np.roll(np.maximum.accumulate(rank + shift) - shift, 1)
        low = np.roll(np.minimum.accumulate(rank - shift) + shift, 1)
        first = np.zeros(len(rank), bool)
        first[self.starts] = True
        high[first] = low[first] = 0
        record = first | (((rank > high) | (rank < low)) & (values[high] - values[low] <= 2 * self.band))
        at = np.flatnonzero(record)
        found = list(zip(self.weights[at].tolist(), self.anchors[last[at]].tolist(), strict=True))
        cuts = [*np.searchsorted(at, self.starts).tolist(), len(at)]
        return [found[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def replay(self, incoming: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """(steadied weights, whether each reading changed the anchor, the anchor after the last reading)."""
        n, ends = len(self.weights), self.starts + self.sizes
        begins = _first_outside(self.weights, incoming, self.starts, ends, self.band)
        changed = np.zeros(n + 1, bool)
        changed[begins[begins < ends]] = True
        # Follow the changes from all beginnings at once, twice as far in each step.
        jump = np.append(np.where(self.next == self.ends, n, self.next), n)
        while (jump < n).any():
            changed[jump[np.flatnonzero(changed)]] = True
            jump = jump[jump]
        changed = changed[:n]
        latest = np.maximum.accumulate(np.where(changed, np.arange(n), -1))
        own = latest >= np.repeat(self.starts, self.sizes)
        held = np.where(own, self.anchors[latest], np.repeat(incoming, self.sizes))
        return np.where(changed, self.weights, held), changed, int(held[-1])


def _runs(batch: pa.RecordBatch) -> tuple[_Runs, bool]:
    """The runs of a batch, and whether the first one goes on from the batch before."""
    starts = np.flatnonzero(batch.column("_row").to_numpy() == 1)
    continued = not len(starts) or starts[0] > 0
    if continued:
        starts = np.append(0, starts)
    weights = batch.column("weight").fill_null(_MISSING).to_numpy()
    return _Runs(weights, starts, batch.column("_band")[0].as_py()), continued


# --- summaries ----------------------------------------------------------------------


def outgoing(records: Records, anchor: int, band: int) -> int:
    """The anchor after a summarised stretch of readings for the one before it."""
    return next((out for reading, out in records if not anchor - band <= reading <= anchor + band), anchor)


def joined(first: Records, second: Records, band: int) -> Records:
    """The summary of two stretches in a row."""
    found = [(reading, outgoing(second, out, band)) for reading, out in first]
    low, high = min(r for r, _ in first), max(r for r, _ in first)
    for reading, out in second:
        if high - low > 2 * band:
            break
        if not low <= reading <= high:
            found.append((reading, out))
            low, high = min(low, reading), max(high, reading)
    return found


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk; a partition holds whole chunks, each in order."""
    held: pa.RecordBatch | None = None
    records: Records = []

    def rows(of: pa.RecordBatch, found: list[Records]) -> pa.RecordBatch:
        listed = [[{"reading": r, "out": out} for r, out in one] for one in found]
        kind = pa.list_(pa.struct([("reading", pa.int64()), ("out", pa.int64())]))
        return pa.record_batch([*of.columns, pa.array(listed, kind)], names=[*of.schema.names, "_records"])

    for batch in batches:
        if not batch.num_rows:
            continue
        runs, continued = _runs(batch)
        found = runs.summaries()
        heads = batch.select(["_chunk", "_band", "_start"]).take(pa.array(runs.starts))
        if held is not None and continued:
            found[0] = joined(records, found[0], runs.band)
        elif held is not None:
            yield rows(held, [records])
        if len(found) > 1:
            yield rows(heads.slice(0, len(found) - 1), found[:-1])
        held, records = heads.slice(len(found) - 1), found[-1]
    if held is not None:
        yield rows(held, [records])


def _listed(batch: pa.RecordBatch) -> Iterator[tuple[dict, Records]]:
    for row in batch.to_pylist():
        yield row, [(r["reading"], r["out"]) for r in row["_records"]]


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One summary for each ``_group`` of summaries in order."""
    held, records = None, []
    for batch in batches:
        done = []
        for row, more in _listed(batch):
            if held is not None and row["_group"] == held["_group"]:
                records = joined(records, more, row["_band"])
                continue
            if held is not None:
                done.append({**held, "_records": [{"reading": r, "out": out} for r, out in records]})
            held, records = row, more
        yield pa.RecordBatch.from_pylist(done, schema=batch.schema)
    if held is not None:
        held["_records"] = [{"reading": r, "out": out} for r, out in records]
        yield pa.RecordBatch.from_pylist([held], schema=batch.schema)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The incoming anchor of each summary of a ``_group``; the first one's is its ``_in``, or else its ``_start``."""
    group, anchor = None, 0
    for batch in batches:
        starts = []
        for row, records in _listed(batch):
            if row["_group"] != group:
                group, anchor = row["_group"], row.get("_in", row["_start"])
            starts.append(anchor)
            anchor = outgoing(records, anchor, row["_band"])
        yield pa.record_batch([batch.column("_chunk"), pa.array(starts, pa.int64())], names=["_chunk", "_in"])


def _in_groups(summaries: DataFrame, group: Column) -> DataFrame:
    """Summaries with their ``_group``, each group whole in one partition and in order."""
    grouped = summaries.select(group.alias("_group"), "_chunk", "_band", "_start", "_records")
    return grouped.repartition("_group").sortWithinPartitions("_group", "_chunk")


def _incoming(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(_chunk, _in): the incoming anchor of every chunk."""
    chunk = summaries.schema["_chunk"]
    starts = StructType([chunk, StructField("_in", LongType())])
    of_chunk = [F.col(f"_chunk.{k}").alias(k) for k in keys]
    in_span = F.struct(*of_chunk, F.floor(F.col("_chunk.time") / CHUNKS_PER_SPAN).alias("time"))
    in_spans = _in_groups(summaries, in_span)
    # A span is named by its time, as a chunk is.
    spans = in_spans.mapInArrow(_fold, in_spans.schema).withColumn("_chunk", F.col("_group"))
    span_starts = _in_groups(spans, F.struct(F.lit(0).alias("all"), *of_chunk)).mapInArrow(_chain, starts)
    # With all columns, also those not needed, so that both uses of the summaries share one shuffle.
    started = in_spans.join(span_starts.select(F.col("_chunk").alias("_group"), "_in"), "_group")
    return started.sortWithinPartitions("_group", "_chunk").mapInArrow(_chain, starts)


# --- whole histories ------------------------------------------------------------------


def _replay(schema: pa.Schema):
    """Steadied readings of each chunk from its incoming anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            runs, continued = _runs(batch)
            incoming = batch.column("_in").to_numpy()[runs.starts]
            if continued:
                incoming[0] = anchor
            steady, changed, anchor = runs.replay(incoming)
            made = {
                "raw_weight": batch.column("weight"),
                "weight": pa.array(steady, mask=steady == _MISSING),
                "anchor_changed": pa.array(changed),
            }
            yield pa.record_batch([made[n] if n in made else batch.column(n) for n in schema.names], schema=schema)

    return run


def time_of(ts: Column, seconds: int) -> Column:
    """Number of the stretch of ``seconds`` that holds a time, free of time zones; a missing time comes first."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    second = days * 86400 + F.hour(ts) * HOUR + F.minute(ts) * 60 + F.second(ts)
    return F.coalesce(F.floor(second / seconds), F.lit(-(1 << 40)))


def partitions_for(readings: DataFrame) -> int | None:
    """How many partitions keep a task's share of the readings small, or None if Spark's own number does."""
    needed = -(-readings.count() // READINGS_PER_TASK)
    return max(needed, int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if needed > 1 else None


def spread(rows: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    """Rows with equal ``keys`` in one of so many partitions; with None, Spark divides them when it has to."""
    return rows.repartition(partitions, *keys) if partitions else rows


def stabilize_from(readings: DataFrame, keys: Sequence[str], chunk_seconds: int = MONTH, partitions: int | None = None) -> DataFrame:
    """Deadband over sequences that each begin with an anchor of their own.

    ``readings`` holds the band and the first anchor of its sequence in
    ``band`` and ``anchor``, beside the columns to return. ``partitions`` are
    those of ``partitions_for``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    keys = list(keys)
    carry = [f for f in readings.schema.fields if f.name not in ("weight", "band", "anchor")]
    chunked = readings.select(
        *[f.name for f in carry],
        "weight",
        F.coalesce("band", F.lit(_NO_BAND)).cast("bigint").alias("_band"),
        F.greatest(F.coalesce("anchor", F.lit(0)), F.lit(0)).cast("bigint").alias("_start"),
        F.struct(*keys, time_of(F.col("ts"), chunk_seconds).alias("time")).alias("_chunk"),
    )
    # Copies of a reading are neighbours in this order; the first one stays.
    order = Window.partitionBy("_chunk").orderBy("ts", "reading_id")
    numbered = spread(chunked, ["_chunk"], partitions).withColumn("_row", F.row_number().over(order)).withColumn("_before", F.lag("reading_id").over(order))
    once = numbered.where("_before IS NULL OR _before != reading_id").drop("_before")

    kind = once.schema
    record = StructType([StructField("reading", LongType()), StructField("out", LongType())])
    summary = StructType([kind["_chunk"], kind["_band"], kind["_start"], StructField("_records", ArrayType(record))])
    starts = _incoming(once.mapInArrow(_summarise, summary), keys)
    ready = once.join(starts, "_chunk", "left").sortWithinPartitions("_chunk", "_row")
    out = StructType(
        [*carry, StructField("raw_weight", LongType()), StructField("weight", LongType()), StructField("anchor_changed", BooleanType())]
    )
    return ready.mapInArrow(_replay(to_arrow_schema(out)), out)


def stabilize_sequence(
    readings: DataFrame, config: DataFrame, keys: Sequence[str] = SCALE_KEY, chunk_seconds: int = MONTH
) -> DataFrame:
    """Deadband over whole histories: each accepted reading becomes the next anchor.

    ``keys`` names the independent sequences (default: one per scale); an
    empty ``keys`` makes all readings one sequence with one shared anchor.
    Readings are taken in ascending (ts, reading_id) order, re-delivered
    copies once. ``config`` is the one-row scale configuration (band and
    starting anchor). Returns one row per distinct reading with
    ``raw_weight``, ``weight`` and ``anchor_changed``. ``chunk_seconds`` is the
    stretch of time that one task works off at a time.
    """
    begun = readings.crossJoin(F.broadcast(config.select("band", "anchor")))
    return stabilize_from(begun, keys, chunk_seconds, partitions_for(readings))


def stabilize_history(readings: DataFrame, config: DataFrame, chunk_seconds: int = MONTH) -> DataFrame:
    """Per-scale deadband over every scale's whole reading history."""
    base = readings.select("reading_id", "company_id", "branch_id", "scale_id", "ts", "weight")
    return stabilize_sequence(base, config, SCALE_KEY, chunk_seconds)


def stabilize_shared(readings: DataFrame, config: DataFrame, chunk_seconds: int = HOUR) -> DataFrame:
    """Deadband with one anchor shared by all scales, as one global sequence."""
    base = readings.select("reading_id", "scale_id", "ts", "weight")
    out = stabilize_sequence(base, config, (), chunk_seconds)
    return out.select("reading_id", "scale_id", "ts", "raw_weight", "weight", "anchor_changed")


def anchor_change_counts(stabilized: DataFrame) -> DataFrame:
    """Daily readings, anchor changes and NULL weights per scale, from a stabilized history."""
    return stabilized.groupBy(*SCALE_KEY, F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("anchor_changed"), True)).alias("changes"),
        F.count(F.when(F.col("raw_weight").isNull(), True)).alias("null_weights"),
    )
