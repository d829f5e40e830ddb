"""Row-by-row reference implementation of the registry, used to verify the bulk loaders."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import duckdb

from roadledger.plans.scores_sql import DRIVER_SCORES
from roadledger.registry import validation_sql
from roadledger.schema import FEEDS

AUTO_ID_TABLES = ("registration", "theft", "fine", "ban")


def iter_validated_rows(connection: duckdb.DuckDBPyConnection) -> Iterator[dict]:
    """Yield each distinct feed row with its `feed`, `rank`, `table` and converted values."""
    for rank, feed in enumerate(FEEDS):
        name = feed.name.removesuffix("_feed")
        rows = connection.sql(
            f"WITH {getattr(validation_sql, f'CHECKED_{name.upper()}')} FROM checked_{name}"
        )
        excluded_columns = {"vin", "owner_id", "driver_id"} - set(feed.columns)
        for values in rows.fetchall():
            row = {
                name: value
                for name, value in zip(rows.columns, values)
                if name not in excluded_columns
            }
            yield row | {
                "feed": feed.name,
                "rank": rank,
                "table": row.get("kind", name),
            }


def insert_all(
    connection: duckdb.DuckDBPyConnection, rows: Iterable[dict]
) -> dict[str, int | None]:
    """Set `outcome`, `new_id` and `score_after` on each row in order, and return all scores."""

    def fetch_distinct(sql: str) -> set:
        return {value for (value,) in connection.sql(sql).fetchall()} - {None}

    scores = dict(connection.sql(DRIVER_SCORES).fetchall())
    stored_points = dict(
        connection.sql("SELECT driver_id, sum(points) FROM fine GROUP BY 1").fetchall()
    )
    badges = fetch_distinct("SELECT badge_number FROM person")
    vins = fetch_distinct("SELECT vin FROM vehicle")
    last_ids = {
        table: max(fetch_distinct(f"SELECT {table}_id FROM {table}"), default=0)
        for table in AUTO_ID_TABLES
    }
    for row in rows:
        row |= {"new_id": None, "score_after": None}
        if row["outcome"] == "invalid":
            continue
        table, row["outcome"] = row["table"], "accepted"
        person_ids = {
            row[name] for name in ("owner_id", "officer_id", "driver_id") if name in row
        }
        if (
            person_ids - scores.keys()
            or table in AUTO_ID_TABLES
            and "vin" in row
            and row["vin"] not in vins
        ):
            row["outcome"] = "orphan"
        elif table in AUTO_ID_TABLES:
            row["new_id"] = last_ids[table] = last_ids[table] + 1
            if table == "fine" and scores[row["driver_id"]] is not None:
                scores[row["driver_id"]] += row["points_value"]
                row["score_after"] = scores[row["driver_id"]]
                last_ids["ban"] += row["score_after"] > 10
        elif table == "vehicle" and row["vin"] not in vins:
            vins.add(row["vin"])
        elif (
            table == "person"
            and row["person_id"] not in scores
            and row["badge_value"] not in badges
        ):
            initial_score = row["score_value"]
            prior_points = stored_points.get(row["person_id"], 0)
            scores[row["person_id"]] = (
                None if initial_score is None else initial_score + prior_points
            )
            badges |= {row["badge_value"]} - {None}
        else:
            row["outcome"] = "duplicate"
    return scores


def live_outcomes(connection: duckdb.DuckDBPyConnection) -> tuple[list[tuple], dict]:
    """Return the outcomes and final scores after applying rows from all feeds in arrival order."""
    rows = sorted(
        iter_validated_rows(connection),
        key=lambda r: (r["received_at"], r["rank"], r["seq"]),
    )
    scores = insert_all(connection, rows)
    return [
        (r["feed"], r["seq"], r["outcome"], r["new_id"], r["score_after"]) for r in rows
    ], scores
