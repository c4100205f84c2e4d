"""Downloading files by address on the executors, with status and retries."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK, MISSING, UNREACHABLE = 200, 404, 503
TIMEOUT = 60  # seconds for one answer

# Answers the request of that number (from 1) for an address: status and body.
Fetch = Callable[[str, int], tuple[int, bytes | None]]


def fetch_url(url: str, request: int) -> tuple[int, bytes | None]:
    """Status and body of an ``http``, ``https`` or ``file`` address; a missing file is 404, an unreachable host 503."""
    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT) as answer:
            return answer.status or OK, answer.read()
    except urllib.error.HTTPError as error:
        return error.code, None
    except urllib.error.URLError as error:
        return (MISSING if isinstance(error.reason, FileNotFoundError) else UNREACHABLE), None
    except (OSError, ValueError) as error:  # a connection lost while reading, or no address at all
        return (UNREACHABLE if isinstance(error, OSError) else MISSING), None


def download(addresses: DataFrame, fetch: Fetch = fetch_url, attempts: int = 3, pause: float = 1.0) -> DataFrame:
    """``addresses`` (with a column ``url``) and what came back: ``attempts``, ``status`` and ``message``.

    Each row's address is requested once, and again as long as the answer is 500 or higher, ``attempts``
    times at most, ``pause`` seconds apart. ``message`` is the body as text if the status is 200, else
    null: a missing file is a row, not an error. Files are handed back one by one, so a task holds one
    at a time. A lost task requests its addresses again.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for i, url in enumerate(part["url"]):
                for request in range(1, attempts + 1):
                    status, body = fetch(url, request)
                    if status < 500 or request == attempts:
                        break
                    time.sleep(pause)
                message = (body or b"").decode("utf-8", "replace") if status == OK else None
                yield part.iloc[i : i + 1].assign(attempts=request, status=status, message=message)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in addresses.schema)
    return addresses.mapInPandas(run, f"{fields}, attempts int, status int, message string")


def missing_files(downloads: DataFrame) -> DataFrame:
    """The addresses that gave no file, with their last status."""
    return downloads.where(F.col("status") != OK).select("url", "attempts", "status")
