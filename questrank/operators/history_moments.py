"""Users' history lists as they were at given moments.

Each user's events and moments are sorted by time and read once, with only
the capped lists in memory.  A later clear or removal thus never reaches back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .history import distinct_events

LISTS = pa.schema([("request_id", pa.int64()), ("user_id", pa.int64()), ("viewed", pa.list_(pa.int64())),
                   ("selected", pa.list_(pa.int64())), ("favorite_genres", pa.list_(pa.string()))])
ACTIONS = ["view", "select", "unselect", "clear_selected", "clear_history", "set_favorites"]


class _Lists:
    """One user's lists; each grows at its end and loses its first entries beyond the cap."""

    def __init__(self, caps: tuple[int, int, int]):
        self.caps = caps
        self.viewed, self.selected, self.favorites = [], [], []

    def apply(self, action: str, appid: int | None, genres: str | None) -> None:
        views, selections, favorites = self.caps
        if action == "view":
            if appid is not None:
                self.viewed = ([a for a in self.viewed if a != appid] + [appid])[-views:]
            for genre in filter(None, map(str.strip, (genres or "").split(";"))):
                if genre not in self.favorites:
                    self.favorites.append(genre)
            self.favorites = self.favorites[-favorites:]
        elif action == "set_favorites":
            self.favorites = genres.split(";")[:favorites] if genres else []
        elif action == "clear_history":
            self.viewed = []
        elif action == "clear_selected":
            self.selected = []
        elif appid is not None:
            kept = [a for a in self.selected if a != appid]
            self.selected = (kept + [appid])[-selections:] if action == "select" else kept


def _replay(caps: tuple[int, int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, lists = None, _Lists(caps)
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["user_id"] != user:
                    user, lists = row["user_id"], _Lists(caps)
                if row["request_id"] is None:
                    lists.apply(row["action"], row["appid"], row["genres"])
                else:
                    found.append({"request_id": row["request_id"], "user_id": user, "viewed": lists.viewed[::-1],
                                  "selected": list(lists.selected), "favorite_genres": list(lists.favorites)})
            yield pa.RecordBatch.from_pylist(found, LISTS)
    return run


def state_at(requests: DataFrame, interactions: DataFrame, views: int = 50, selections: int = 20,
             favorites: int = 10) -> DataFrame:
    """Per request with a user, the user's lists from events before ``requested_at``.

    ``viewed`` is newest first, ``selected`` and ``favorite_genres`` oldest first;
    all are empty for a user without earlier events.
    """
    moments = requests.where("user_id is not null").select("user_id", F.col("requested_at").alias("ts"), "request_id")
    last = moments.groupBy("user_id").agg(F.max("ts").alias("last_ts"))
    events = (distinct_events(interactions).where(F.col("action").isin(*ACTIONS)).join(last, "user_id")
              .where("ts < last_ts").select("user_id", "ts", "event_id", "action", "appid", "genres"))
    # A null event_id sorts first: a moment comes before the events of the same instant.
    rows = events.unionByName(moments, allowMissingColumns=True)
    ordered = rows.repartition("user_id").sortWithinPartitions("user_id", "ts", "event_id")
    return ordered.mapInArrow(_replay((views, selections, favorites)), "request_id long, user_id long, "
                              "viewed array<long>, selected array<long>, favorite_genres array<string>")
