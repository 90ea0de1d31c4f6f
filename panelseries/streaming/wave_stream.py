"""Keep every country's list of waves current while report files keep arriving.

The stream keeps one state per country: its daily sums of new confirmed cases,
at most one entry per calendar day.  A batch is summed per country and day
inside the tasks that read it, so a country with very many rows reaches its
state as a few sums.  Only countries with new rows are matched again, over
their whole series, so late and revised rows move, split or remove waves as
they should; nothing is dropped as late.

State and source position are committed together, so a batch replayed after a
failure starts from the state before it and replaces the list it had stored.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

import panelseries.streaming.wave_stream as _this_module
from panelseries.operators.waves import WAVE_COLUMNS
from panelseries.schemas import CASE_REPORTS
from panelseries.streaming.stream import claim, refuse_foreign

cloudpickle.register_pickle_by_value(_this_module)

WAVES = ("country_region string, wave_number long, wave_start date, peak_date date, wave_end date, "
         "peak_smoothed_new_cases long")
EPOCH = dt.date(1970, 1, 1)


def waves_of(days: np.ndarray, sums: np.ndarray, known: np.ndarray, window: int = 7, lag: int = 3,
             min_up: int = 3, min_down: int = 3) -> list[tuple]:
    """The waves of one series: (number, start, peak, end, peak value).

    ``known`` counts the values behind each day's sum; a day without any has no
    new cases but is a row all the same.  The rules are those of
    :func:`panelseries.operators.waves.detect_waves`.
    """
    sums, known = (np.concatenate((np.zeros(window, np.int64), np.cumsum(x))) for x in (sums, known > 0))
    totals, counts = sums[window:] - sums[:-window], known[window:] - known[:-window]
    smooth = np.divide(totals, counts, out=np.full(len(totals), np.nan), where=counts > 0)
    earlier = np.concatenate((np.full(lag, np.nan), smooth))[:len(smooth)]
    labels = "".join(np.where(smooth > earlier, "U", np.where(smooth < earlier, "D", "F")))
    found = []
    for number, match in enumerate(re.finditer(f".U{{{min_up},}}D{{{min_down},}}", labels), 1):
        first, last = match.span()
        peak = float(np.nanmax(smooth[first:last]))
        found.append((number, *(EPOCH + dt.timedelta(days=int(days[i])) for i in (
            first + 1, first + match[0].rindex("U"), last - 1)), int(math.copysign(math.floor(abs(peak) + 0.5), peak))))
    return found


def _sum_by_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        daily = pa.table(batch).group_by(["country_region", "day"]).aggregate([("difference", "sum"), ("difference", "count")])
        daily = daily.rename_columns(["country_region", "day", "new_cases", "known"]).combine_chunks()
        yield from daily.set_column(2, "new_cases", daily["new_cases"].fill_null(0)).to_batches()


def _rematch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a batch to one country's series and list its waves anew; a country
    without any has one row without a wave number."""
    series = [pd.DataFrame({c: np.frombuffer(x, np.int64) for c, x in zip(("day", "new_cases", "known"), state.get, strict=True)})] \
        if state.exists else []
    daily = pd.concat([*series, *(p[["day", "new_cases", "known"]] for p in parts)]).groupby("day").sum().sort_index()
    columns = [daily.index.to_numpy(np.int64), *(daily[c].to_numpy(np.int64) for c in ("new_cases", "known"))]
    state.update(tuple(c.tobytes() for c in columns))
    found = waves_of(*columns) or [(None,) * 5]
    rows = pd.DataFrame([(key[0], *w) for w in found], columns=WAVE_COLUMNS, dtype=object)
    yield rows.astype({"wave_number": "Int64", "peak_smoothed_new_cases": "Int64"})


def stream_waves(spark: SparkSession, source: str, table_path: str, checkpoint: str, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from the landing folder ``source``; the list of waves
    is kept in ``table_path``.  Triggers, restarts and checkpoints work as in
    :func:`panelseries.streaming.stream.stream_national_daily`."""
    refuse_foreign(spark, table_path, checkpoint)
    reader = spark.readStream.schema(CASE_REPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    confirmed = reader.parquet(source).where("case_type = 'Confirmed' and date is not null") \
        .select("country_region", F.unix_date("date").cast("long").alias("day"), "difference")
    waves = confirmed.mapInArrow(_sum_by_day, "country_region string, day long, new_cases long, known long") \
        .groupBy("country_region").applyInPandasWithState(
            _rematch, WAVES, "days binary, sums binary, known binary", "update", GroupStateTimeout.NoTimeout)

    def store(batch: DataFrame, batch_id: int) -> None:
        claim(batch.sparkSession, table_path, checkpoint)
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/waves/batch_id={batch_id}")

    return (waves.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 hour"})).start())


def read_waves(spark: SparkSession, table_path: str) -> DataFrame:
    """Every country's current waves: its rows of the newest batch that had any."""
    stored = spark.read.schema(f"{WAVES}, batch_id long").parquet(f"{table_path.rstrip('/')}/waves")
    newest = stored.groupBy("country_region").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(newest, ["country_region", "batch_id"]).where("wave_number is not null").select(*WAVE_COLUMNS)
