"""Fetching vendor documents on the executors.

A *transport* is a picklable callable ``(url) -> (status, body)``; status 0
means no answer came back.  The request plan is spread over many small tasks,
so a lost one repeats few calls.  Each running task keeps up to
``threads_per_task`` requests in flight; with the session's cores that bounds
the concurrent calls the vendor sees.

Fetched rows must be landed before anything else reads them: recomputing a
lazy fetch would call the vendor again.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebook.sources.schemas import FETCHED_DOCUMENT

REQUESTS_PER_TASK = 500

Transport = Callable[[str], tuple[int, "str | None"]]


def http_transport(timeout: float = 30.0, headers: dict[str, str] | None = None) -> Transport:
    """A transport that GETs the URL over HTTP(S) and returns status and body text."""
    request_headers = {"Accept": "application/json", **(headers or {})}

    def get(url: str) -> tuple[int, str | None]:
        request = urllib.request.Request(url, headers=request_headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as answer:
                return answer.status, answer.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return 0, None

    return get


def fetch_snapshots(plan: DataFrame, transport: Transport, partitions: int | None = None,
                    threads_per_task: int = 4, strict: bool = False) -> DataFrame:
    """Fetch one document per planned ``(coin_id, date, url)`` row, recording status and body.

    With ``strict``, any status but 200 raises instead of being recorded.
    """
    partitions = partitions or plan.count() // REQUESTS_PER_TASK + 1
    names = [f.name for f in FETCHED_DOCUMENT.fields]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads_per_task) as pool:
            for batch in batches:
                answers = list(pool.map(transport, batch["url"]))
                for url, (code, _) in zip(batch["url"], answers):
                    if strict and code != 200:
                        raise RuntimeError(f"status {code} for {url}")
                out = batch[["coin_id", "date", "url"]].copy()
                out["status"] = pd.Series([int(code) for code, _ in answers],
                                          index=out.index, dtype="int32")
                out["response"] = pd.Series([body for _, body in answers],
                                            index=out.index, dtype="object")
                yield out[names]

    rows = plan.select("coin_id", "date", "url").repartition(partitions, "coin_id", "date")
    return rows.mapInPandas(fetch, FETCHED_DOCUMENT)


def stamp_arrival(fetched: DataFrame, arrival_seq: int) -> DataFrame:
    """Add the landing batch number and landing time to fetched rows."""
    return fetched.withColumn("arrival_seq", F.lit(arrival_seq).cast("long")) \
                  .withColumn("landed_at", F.current_timestamp())
