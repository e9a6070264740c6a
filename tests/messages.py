"""Building small message tables in tests."""

from __future__ import annotations

import datetime as dt
import json

from aerolake import schemas


def message_rows(items, start=dt.datetime(2021, 5, 22, 12, 0, 0)):
    """Rows of the message schema from ``(key, body)`` pairs; bodies may be dicts or text."""
    rows = []
    for i, (key, body) in enumerate(items):
        if isinstance(body, (dict, list)):
            body = json.dumps(body)
        rows.append((
            None if key is None else key.encode("utf-8"),
            None if body is None else body.encode("utf-8"),
            "sensor", i % 3, i, start + dt.timedelta(minutes=i), 0,
        ))
    return rows


def messages_df(spark, items):
    return spark.createDataFrame(message_rows(items), schemas.MESSAGES)


def one_value(value=12.5, name="PM25", since="2021-05-22T10:00:29.999Z", till="2021-05-22T11:00:29.999Z"):
    """A document with one current value (values invented for the test)."""
    return {"current": {"fromDateTime": since, "tillDateTime": till, "values": [{"name": name, "value": value}],
                        "indexes": [], "standards": []},
            "history": [], "forecast": []}
