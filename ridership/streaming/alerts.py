"""Alerts for stations that stand without a bike, raised while rides arrive.

Rides arrive in order of departure. One stateful step follows every bike and
tells the stations when one comes to stand there or leaves. Bikes are followed in
groups, since each call of a stateful step costs far more than a few rides. The next follows
every station and raises the alert by a timer, so it needs no further ride there.
Spark keeps both states in the checkpoint, so a restart goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

EMPTY_MINUTES = 30
BIKE_GROUPS = 512

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_MINUTE = 60_000_000
_RIDE = ["bike_id", "started", "ride_id", "end_station", "ended"]
_TYPES = {"bike_id": "int64", "started": "int64", "ride_id": "int64", "end_station": "float64", "ended": "float64", "new": "bool"}


class _Bikes(StatefulProcessor):
    """Per group of bikes: +1 where and when one comes to stand, -1 when its next ride takes it away."""

    def init(self, handle) -> None:
        self.last = handle.getValueState("last", ", ".join(f"{c} array<long>" for c in _RIDE))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last = pd.DataFrame(dict(zip(_RIDE, self.last.get() or [[]] * len(_RIDE)))).assign(new=False)
        rides = pd.concat([last.astype(_TYPES), *(batch[_RIDE].assign(new=True).astype(_TYPES) for batch in rows)])
        rides = rides.sort_values(["bike_id", "started", "ride_id", "new"], ignore_index=True)
        # What sorts before a bike's last known ride is a repeated row, or one that another ride of the same moment follows.
        known = (~rides["new"]).groupby(rides["bike_id"])
        rides = rides[(known.cumsum() > 0) | ~known.transform("any")].drop_duplicates(["bike_id", "started", "ride_id"])
        stands = rides["end_station"].notna() & rides["ended"].notna()
        rides["end_station"] = rides["end_station"].where(stands)
        rides["ended"] = rides[["ended", "started"]].max(axis=1).where(stands)

        before = rides[["end_station", "ended"]].shift().where(rides["bike_id"] == rides["bike_id"].shift())
        # Taken before it was returned, it never stood there: both changes fall on one moment.
        taken = pd.DataFrame({"station": before["end_station"], "micros": before["ended"].clip(lower=rides["started"]), "change": -1})
        returned = pd.DataFrame({"station": rides["end_station"], "micros": rides["ended"], "change": 1})[rides["new"]]
        frame = pd.concat([taken, returned]).dropna().astype("int64")

        last = rides.drop_duplicates("bike_id", keep="last")
        self.last.update(tuple([None if pd.isna(x) else int(x) for x in last[c]] for c in _RIDE))
        yield frame.assign(at=pd.to_datetime(frame["micros"], unit="us", utc=True))

    def close(self) -> None:
        pass


class _Stations(StatefulProcessor):
    """Per station: how many bikes stand there, since when none does, and changes still to come."""

    def __init__(self, minutes: int):
        self.wait = minutes * _MINUTE

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", "bikes long, since long, times array<long>, changes array<long>")

    def _advance(self, key, added: Iterable[tuple[int, int]], watermark: int) -> Iterator[pd.DataFrame]:
        """Take in all changes up to the watermark, before which every ride is known."""
        bikes, since, times, changes = self.state.get() or (0, None, [], [])
        coming = dict(zip(times, changes))
        for at, change in added:
            coming[at] = coming.get(at, 0) + change
        known = watermark * 1_000
        alerts = []
        for at in sorted(t for t in coming if t <= known):
            before, bikes = bikes, bikes + coming.pop(at)
            if before == 0 and bikes > 0:
                if since is not None and at >= since + self.wait:
                    alerts.append(since)
                since = None
            elif before > 0 and bikes == 0:
                since = at
        # The watermark stays a millisecond behind the latest departure.
        if since is not None and since + self.wait <= known + 1_000:
            alerts.append(since)
            since = None
        self.state.update((bikes, since, list(coming), list(coming.values())))
        due = [min(coming) // 1_000] if coming else []
        due += [(since + self.wait) // 1_000 - 1] if since is not None else []
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if due:
            self.handle.registerTimer(max(min(due), watermark + 1))
        frame = pd.DataFrame({"since": alerts}, dtype="int64")
        yield frame.assign(station=key[0], alert=frame["since"] + self.wait)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        added = [pair for batch in rows for pair in zip(batch["micros"].tolist(), batch["change"].tolist())]
        return self._advance(key, added, max(0, timerValues.getCurrentWatermarkInMs()))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._advance(key, [], timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def empty_station_alerts(rides: DataFrame, minutes: int = EMPTY_MINUTES) -> DataFrame:
    """One row each time a station has stood without a bike for ``minutes``: station, empty_since, alert_at.

    ``rides`` is a stream in order of departure; equal times may come in any
    order and a row may be repeated. A bike stands where its last ride ended,
    until its next one starts anywhere. Before its first return it stands
    nowhere. A bike that arrives just as the last one leaves leaves no gap; one
    that arrives just as the time is up comes too late. An alert comes once a
    departure at or after its time has arrived.
    """
    known = rides.where("bike_id IS NOT NULL AND started_at IS NOT NULL AND ride_id IS NOT NULL")
    known = known.withWatermark("started_at", "1 millisecond").select(
        "bike_id", "ride_id", "end_station", "started_at",
        F.unix_micros("started_at").alias("started"), F.unix_micros("ended_at").alias("ended"),
        F.pmod(F.xxhash64("bike_id"), F.lit(BIKE_GROUPS)).alias("bikes"),
    )
    changes = known.groupBy("bikes").transformWithStateInPandas(
        _Bikes(), "station long, micros long, change long, at timestamp", "append", "eventTime", eventTimeColumnName="at"
    )
    alerts = changes.groupBy("station").transformWithStateInPandas(
        _Stations(minutes), "since long, station long, alert long", "append", "eventTime"
    )
    return alerts.select(
        "station", F.timestamp_micros("since").alias("empty_since"), F.timestamp_micros("alert").alias("alert_at")
    )


def start_empty_station_alerts(
    rides: DataFrame, path: str, checkpoint: str | None = None, available_now: bool = False,
    processing_time: str = "1 minute", minutes: int = EMPTY_MINUTES,
) -> StreamingQuery:
    """Append alerts to a Parquet sink as they arise; a restart neither loses nor repeats one."""
    conf = rides.sparkSession.conf
    writer = empty_station_alerts(rides, minutes).writeStream.outputMode("append").format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint or f"{path.rstrip('/')}_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    # Timers need this state store. A stream keeps the settings that it starts with.
    before = conf.get(_PROVIDER, None)
    conf.set(_PROVIDER, _ROCKSDB)
    try:
        return writer.start()
    finally:
        if before is None:
            conf.unset(_PROVIDER)
        else:
            conf.set(_PROVIDER, before)
