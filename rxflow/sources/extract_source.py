"""A Spark data source that fetches monthly extracts, one month per partition.

``spark.read.format("rx_extract")`` with options:

* ``months``: comma-separated ``yyyyMM`` months to fetch;
* ``url_template``: URL with ``{month}`` (``yyyyMM``), ``{offset}`` and
  ``{page_size}`` placeholders, e.g.
  ``https://host/api?resource_id=RXM_{month}&offset={offset}&limit={page_size}``;
  without ``{offset}`` a month is one request;
* ``page_size`` (default 30000): records asked for at a time; pages are fetched
  until one is not full, so a month always arrives whole;
* ``timeout`` (seconds, default 120).

Each month is an input partition, so executors fetch months in parallel and a
failed task refetches only its own month.  Rows have the landed-document
layout (``doc_id, resource_id, chunk_no, landed_at, http_status, body``): a
page has its number as ``chunk_no``; a response with another status than 200
keeps its status and body.  A lost connection fails the task, which Spark tries
again.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import sys
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from rxflow.schemas import LANDED_DOCS_SCHEMA, RESOURCE_PREFIX

# Ship this module's classes to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "rx_extract"


class MonthPartition(InputPartition):
    def __init__(self, month: str):
        super().__init__(month)
        self.month = month


def fetch(url: str, timeout: float) -> tuple[int | None, str | None]:
    """(HTTP status, body text) of a URL; (None, None) when no response came.

    ``file:`` URLs answer 200 with the file, or 404 when it does not exist.
    """
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except urllib.error.URLError as err:
        if url.startswith("file:") and isinstance(err.reason, FileNotFoundError):
            return 404, ""
        return None, None
    except (TimeoutError, ConnectionError, OSError):
        return None, None


def record_count(body: str) -> int:
    """Records in a page; 0 when it is no usable extract."""
    try:
        return len(json.loads(body)["result"]["result"]["records"])
    except (ValueError, KeyError, TypeError):
        return 0


class MonthlyExtractReader(DataSourceReader):
    def __init__(self, options):
        self.months = [m.strip() for m in options.get("months", "").split(",") if m.strip()]
        self.url_template = options["url_template"]
        self.page_size = int(options.get("page_size", "30000"))
        self.timeout = float(options.get("timeout", "120"))

    def partitions(self):
        return [MonthPartition(m) for m in self.months]

    def read(self, partition):
        month = partition.month
        paged = "{offset}" in self.url_template
        for page in itertools.count():
            url = self.url_template.format(month=month, offset=page * self.page_size, page_size=self.page_size)
            status, body = fetch(url, self.timeout)
            if status is None:
                # The task fails and is tried again: a lost connection is no missing month.
                raise ConnectionError(f"no answer from {url}")
            n = record_count(body) if paged else 0
            if page and not n:
                return
            landed_at = dt.datetime.now(dt.timezone.utc)
            yield (int(month) * 1000 + page, f"{RESOURCE_PREFIX}{month}", page, landed_at, status, body)
            if n < self.page_size:
                return


class MonthlyExtractSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return LANDED_DOCS_SCHEMA

    def reader(self, schema):
        return MonthlyExtractReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("rx_extract")`` available in this session."""
    spark.dataSource.register(MonthlyExtractSource)


def fetch_months(spark: SparkSession, months: list[dt.date], url_template: str, page_size: int = 30000):
    """Landed documents for ``months``, fetched in parallel by the executors."""
    register(spark)
    return (
        spark.read.format(FORMAT)
        .option("months", ",".join(m.strftime("%Y%m") for m in months))
        .option("url_template", url_template)
        .option("page_size", str(page_size))
        .load()
    )
