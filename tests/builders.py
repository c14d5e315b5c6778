"""Small catalog tables for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def listing_rows(models):
    """Listing rows from ``(name, project, [explore names] or None)``."""
    return [
        {"name": n, "project_name": p, "label": None,
         "explores": None if ex is None else [{"name": e, "label": None, "hidden": False, "group_label": None}
                                              for e in ex]}
        for n, p, ex in models
    ]


def response_rows(answers):
    """Response rows from ``(model, explore, status, body)``; bodies that are dicts become JSON text."""
    out = []
    for i, (m, e, status, body) in enumerate(answers):
        text = json.dumps(body) if isinstance(body, (dict, list)) else body
        out.append({"response_id": i, "run_id": "run_a", "model_name": m, "explore_name": e, "status": status,
                    "body": text, "error": None if status == 200 else f"HTTP {status}",
                    "fetched_at": T0 + timedelta(seconds=i)})
    return out


def frames(spark, listing, responses, folder=None):
    """Listing and responses DataFrames; written to Parquet first when ``folder`` is given."""
    from fieldatlas.functions.contract import MODEL_LISTING_SCHEMA, RESPONSES_SCHEMA

    lst = spark.createDataFrame(listing, MODEL_LISTING_SCHEMA)
    rsp = spark.createDataFrame(responses, RESPONSES_SCHEMA)
    if folder is None:
        return lst, rsp
    lst.write.parquet(f"{folder}/model_listing.parquet")
    rsp.write.parquet(f"{folder}/explore_responses.parquet")
    return (spark.read.schema(MODEL_LISTING_SCHEMA).parquet(f"{folder}/model_listing.parquet"),
            spark.read.schema(RESPONSES_SCHEMA).parquet(f"{folder}/explore_responses.parquet"))
