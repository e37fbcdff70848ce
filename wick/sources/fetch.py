"""Fetching candle pages from an exchange's REST API on the executors.

Requests are spread over tasks and each task calls the transport once per
request; every reply or failure becomes one landed response row, so nothing
is lost and failed windows can be fetched again. All tasks share the exchange's
rate limit, so each pauses for as many request intervals as there are tasks.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wick.schemas import CANDLE_PAGES_SCHEMA

#: A transport takes one request (symbol, granularity, start_time, end_time)
#: and returns (status, error, body): status NULL when no reply came, error
#: 'timeout' or 'network' then, body the raw reply text.
Transport = Callable[[dict], tuple]


#: Replies a task holds before it passes them on.
REPLIES = 100


def _iso(epoch: int) -> str:
    return datetime.fromtimestamp(epoch, tz=timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


class HttpTransport:
    """GET ``{base_url}/products/{symbol}/candles?start=&end=&granularity=``.

    ``pause`` seconds are slept after each request made by a task, and
    ``headers`` are sent with it.
    """

    def __init__(self, base_url: str | None, timeout: float = 10.0, pause: float = 0.0,
                 headers: dict[str, str] | None = None):
        self.headers = headers or {}
        self.base_url = base_url.rstrip("/") if base_url else None
        self.timeout = timeout
        self.pause = pause

    def __call__(self, req: dict) -> tuple:
        if not self.base_url:
            return None, "network", None
        url = (f"{self.base_url}/products/{urllib.parse.quote(req['symbol'], safe='')}/candles?start={_iso(req['start_time'])}"
               f"&end={_iso(req['end_time'])}&granularity={req['granularity']}")
        try:
            request = urllib.request.Request(url, headers=self.headers)
            with urllib.request.urlopen(request, timeout=self.timeout) as r:
                return r.status, None, r.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, None, e.read().decode("utf-8", "replace")
        except TimeoutError:
            return None, "timeout", None
        except (OSError, http.client.HTTPException, ValueError) as e:
            late = isinstance(getattr(e, "reason", None), TimeoutError)
            return None, "timeout" if late else "network", None
        finally:
            if self.pause:
                time.sleep(self.pause)


def fetch_pages(requests: DataFrame, transport: Transport, partitions: int | None = None,
                id_base: int = 0) -> DataFrame:
    """Call ``transport`` for every request row and return landed responses.

    ``requests`` has job_id, symbol, granularity, start_time, end_time.
    Output has the columns of the landed ``candle_pages`` table; response ids
    are ``id_base`` plus a unique id per request row.
    """
    if partitions:
        requests = requests.repartition(partitions, "job_id", "start_time")
    req = requests.select("job_id", "symbol", "granularity", "start_time", "end_time",
                          (F.lit(id_base) + F.monotonically_increasing_id()).alias("response_id"))
    arrow_schema = pa.schema([
        ("response_id", pa.int64()), ("job_id", pa.int64()), ("symbol", pa.string()),
        ("granularity", pa.int32()), ("start_time", pa.int64()), ("end_time", pa.int64()),
        ("fetched_at", pa.timestamp("us", tz="UTC")), ("status", pa.int32()),
        ("error", pa.string()), ("body", pa.string())])

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, REPLIES) for b in batches for at in range(0, len(b), REPLIES)):
            rows = batch.to_pylist()
            out = {name: [] for name in arrow_schema.names}
            for r in rows:
                status, error, body = transport(r)
                for k in ("response_id", "job_id", "symbol", "granularity", "start_time",
                          "end_time"):
                    out[k].append(r[k])
                out["fetched_at"].append(datetime.now(timezone.utc))
                out["status"].append(status)
                out["error"].append(error)
                out["body"].append(body)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return req.mapInArrow(call, CANDLE_PAGES_SCHEMA)


def body_of(candles: list[list[float]]) -> str:
    """The wire form of a page: a JSON array of [time, low, high, open, close, volume]."""
    return json.dumps(candles)
