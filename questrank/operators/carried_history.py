"""Carrying stored user histories on with later events, without replaying the log.

A user's stored lists are the state of a fold over only the events since they
were saved.  Users are hash-partitioned; each partition is sorted so that a
user's stored state comes before their events, and read in one streaming pass
that holds the bounded lists of one user at a time.  Ratings don't depend on
the order of other events and are merged by aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.documents import CLICKS_SCHEMA, SEARCH_SCHEMA, SELECTED_SCHEMA, VIEWED_SCHEMA
from .history import distinct_events, latest_ratings

LISTS = {"viewed_games": VIEWED_SCHEMA, "selected_games": SELECTED_SCHEMA, "search_history": SEARCH_SCHEMA,
         "recommendations_clicked": CLICKS_SCHEMA}
CAPS = {"viewed_games": 50, "selected_games": 20, "search_history": 50, "recommendations_clicked": 100, "favorite_genres": 10}
STATE = ", ".join([*(f"{name}: array<{kind}>" for name, kind in LISTS.items()), "favorite_genres: array<string>"])


def apply_event(state: dict[str, list], event: dict) -> None:
    """Change a user's lists as ``event`` demands; the oldest entry comes first in each."""
    action, item = event["action"], event["appid"]

    def put(name: str, entry: object, others: list) -> None:
        state[name] = [*others, entry][-CAPS[name]:]

    def without(name: str) -> list:
        return [x for x in state[name] if x["appid"] != item]

    if action in ("view", "select") and item is not None:
        name = "viewed_games" if action == "view" else "selected_games"
        put(name, {"appid": item, "name": event["name"], "genres": event["genres"], "price": event["price"], "timestamp": event["at"]}, without(name))
    elif action == "unselect" and item is not None:
        state["selected_games"] = without("selected_games")
    elif action == "clear_selected":
        state["selected_games"] = []
    elif action == "clear_history":
        state.update(viewed_games=[], search_history=[], recommendations_clicked=[])
    elif action == "search" and event["query"] is not None:
        past = state["search_history"]
        if not past or past[-1]["query"] != event["query"]:
            put("search_history", {"query": event["query"], "timestamp": event["at"]}, past)
    elif action == "click":
        put("recommendations_clicked", {"source_appid": event["source_appid"], "clicked_appid": item, "timestamp": event["at"]}, state["recommendations_clicked"])
    if action == "view":
        for genre in map(str.strip, (event["genres"] or "").split(";")):
            if genre and genre not in state["favorite_genres"]:
                state["favorite_genres"] = [*state["favorite_genres"], genre]
        state["favorite_genres"] = state["favorite_genres"][-CAPS["favorite_genres"]:]
    elif action == "set_favorites":
        state["favorite_genres"] = event["genres"].split(";")[:CAPS["favorite_genres"]] if event["genres"] else []


def later_events(documents: DataFrame, interactions: DataFrame) -> DataFrame:
    """Each user's distinct events since their document was saved; all events if there is none that parses."""
    saved = documents.where("not corrupt").select("user_id", "saved_at")
    return distinct_events(interactions).join(saved, "user_id", "left").where("saved_at is null or ts > saved_at").drop("saved_at")


def carried_lists(documents: DataFrame, events: DataFrame) -> DataFrame:
    """``user_id``, the lists of every user of either table after ``events``, and ``changed``: whether there were any."""
    known = {name: F.filter(name, lambda x: x["appid"].isNotNull()) for name in ("viewed_games", "selected_games")}
    stored = documents.select("user_id", F.struct(*(known.get(name, F.col(name)).alias(name) for name in CAPS)).cast(f"struct<{STATE}>").alias("state"))
    fields = ["ts", "event_id", "action", "appid", "source_appid", "query", "name", "genres", "price"]
    rows = events.select("user_id", *fields, F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("at")).unionByName(stored, allowMissingColumns=True)
    schema = pa.schema([("user_id", pa.int64()), ("changed", pa.bool_())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, state, changed, done, kinds = None, None, False, [], None

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pylist(done, pa.schema([*schema, *kinds]))
            done.clear()
            return batch

        for batch in batches:
            kinds = list(batch.schema.field("state").type)
            for row in batch.to_pylist():
                if state is None or row["user_id"] != user:
                    if state is not None:
                        done.append({"user_id": user, "changed": changed, **state})
                    if len(done) >= 1000:
                        yield flush()
                    user, changed, state = row["user_id"], False, {name: [] for name in CAPS}
                if row["action"] is None:
                    state.update(row["state"])
                else:
                    apply_event(state, row)
                    changed = True
        if state is not None:
            done.append({"user_id": user, "changed": changed, **state})
            yield flush()

    # Without a time, the stored state sorts before all events.
    ordered = rows.repartition("user_id").sortWithinPartitions("user_id", "ts", "event_id")
    return ordered.mapInArrow(fold, f"user_id long, changed boolean, {STATE}")


def carried_ratings(documents: DataFrame, events: DataFrame) -> DataFrame:
    """``user_id, appid, rating, timestamp``: stored ratings, replaced by later ones of the same item."""
    stored = documents.select("user_id", F.explode("game_ratings").alias("key", "r")).select(
        "user_id", F.expr("try_cast(key as bigint)").alias("appid"), "r.rating", "r.timestamp", F.lit(0).alias("later"))
    fresh = latest_ratings(events).select("user_id", "appid", "rating", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"), F.lit(1).alias("later"))
    usable = stored.where("appid is not null and rating is not null and not isnan(rating)").unionByName(fresh)
    return usable.groupBy("user_id", "appid").agg(F.max_by(F.struct("rating", "timestamp"), "later").alias("r")).select("user_id", "appid", "r.*")
