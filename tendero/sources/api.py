"""The accounting API as a Spark data source: a parallel, paged read.

The API serves each collection in pages of ``page_size`` documents at a
record offset.  This source plans the offsets 0, L, 2L, ... below the
collection size and gives each input partition a run of consecutive pages,
so executors fetch pages in parallel instead of one blocking loop.  Every
response is one row in the page-log layout (``schemas.API_PAGES``), failed
attempts and retries included, so the rows can be appended to the landed page
log and go through the same classification and quarantine as any page.

Read as a stream, the source goes on behind the last record of the run before: the
record offset is the stream's progress, kept in its checkpoint.  ``read_api_documents``
gives single documents instead of pages, and turns a query's filters on ``date`` and
``type`` into parameters of the requests.

Options:

``url_template``   page URL with ``{resource}``, ``{start}`` and ``{limit}``
                   placeholders (required), and ``{filters}`` for pushed-down filters;
``resource``       collection name, such as ``invoices`` (required);
``total``          collection size; when absent it is read from the count
                   probe at ``probe_template`` (``metadata.total``);
``page_size``      documents per page (default 30);
``pages_per_partition``  pages fetched by one task (default 100), more if a read would
                   need over ``MOST_TASKS`` tasks;
``first_page_id``  page_id of the first page of this run (default 0);
``headers``        JSON object of request headers, such as authorisation;
``retries``        extra attempts after a failed request (default 2);
``wait``           seconds before the first extra attempt (default 2), doubled for
                   each further one;
``timeout``        seconds per request (default 60);
``client``         ``module:function`` that answers a request in place of an HTTP call:
                   (url, headers, timeout) to (status, body); status 0 is a lost connection.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
)

from tendero.schemas import API_PAGES

SOURCE_NAME = "tendero_api_pages"
DOCUMENT_SOURCE_NAME = "tendero_api_documents"
API_DOCUMENTS = ("resource string, start bigint, position int, id string, date date, "
                 "type string, document string")
#: Tasks of one read, at most: the driver keeps a record of each, in every later step.
MOST_TASKS = 200
#: Request parameters that ask for documents dated from a day on, and of one type.
DATE_PARAMETER, TYPE_PARAMETER = "date_afterOrNow", "type"


def _fetch(url: str, headers: dict, timeout: float) -> tuple[int, str | None]:
    """HTTP status and body of one request; a transport failure gives status 0."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError, TimeoutError):
        return 0, None


class RecordRange(InputPartition):
    """Records ``first`` up to, but not with, ``end`` of one collection."""

    def __init__(self, first: int, end: int):
        super().__init__((first, end))
        self.first = first
        self.end = end


class ApiRequests:
    """The requests that a read makes, and their plan."""

    def __init__(self, options: dict):
        self.template = options["url_template"]
        self.resource = options["resource"]
        self.page_size = int(options.get("page_size", 30))
        self.per_partition = int(options.get("pages_per_partition", 100))
        self.first_page_id = int(options.get("first_page_id", 0))
        self.headers = json.loads(options.get("headers", "{}"))
        self.retries = int(options.get("retries", 2))
        self.wait = float(options.get("wait", 2))
        self.timeout = float(options.get("timeout", 60))
        self.total = options.get("total")
        self.probe_template = options.get("probe_template")

        self.client = options.get("client")
        self.filters: dict[str, str] = {}

    def ask(self, template: str, start: int, limit: int) -> tuple[int, str | None]:
        """One answer; the filters follow each other as ``&name=value``."""
        url = template.format(
            resource=self.resource, start=start, limit=limit,
            filters="".join(f"&{k}={urllib.parse.quote(v)}" for k, v in self.filters.items()))
        if not self.client:
            return _fetch(url, self.headers, self.timeout)
        module, _, function = self.client.partition(":")
        return getattr(importlib.import_module(module), function)(url, self.headers, self.timeout)

    def count(self) -> int:
        """How many documents the collection holds now, of those that the filters ask for."""
        if self.total is not None:
            return int(self.total)
        if not self.probe_template:
            raise ValueError("give either 'total' or 'probe_template'")
        status, body = list(self.attempts(self.probe_template, 0, self.page_size))[-1][2:]
        if status != 200 or not body:
            raise ValueError(f"count probe failed with status {status}")
        return int(json.loads(body)["metadata"]["total"])

    def ranges(self, first: int, end: int) -> list[RecordRange]:
        pages = -(-(end - first) // self.page_size)
        step = self.page_size * max(self.per_partition, -(-pages // MOST_TASKS))
        return [RecordRange(at, min(at + step, end)) for at in range(first, end, step)]

    def attempts(self, template: str, start: int, limit: int) -> Iterator[tuple]:
        """(attempt, time, status, body) of one request, until an answer isn't blank or
        cut off."""
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.wait * 2 ** (attempt - 1))
            asked_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            status, body = self.ask(template, start, limit)
            yield attempt, asked_at, status, body
            if _complete(status, body):
                break

    def pages(self, records: RecordRange) -> Iterator[tuple[int, int, list[tuple]]]:
        """(start, limit, attempts) of the requests that bring a range of records."""
        for start in range(records.first, records.end, self.page_size):
            limit = min(self.page_size, records.end - start)
            yield start, limit, self.attempts(self.template, start, limit)


def _complete(status: int, body: str | None) -> bool:
    """Whether an answer is a whole JSON text."""
    try:
        return status == 200 and body is not None and json.loads(body) is not None
    except ValueError:
        return False


class ApiPageReader(ApiRequests, DataSourceReader):
    def partitions(self) -> list[RecordRange]:
        # Every page is asked for in full size, the last one too.
        pages = -(-max(self.count(), 0) // self.page_size)
        return self.ranges(0, pages * self.page_size)

    def read(self, partition: RecordRange) -> Iterator[tuple]:
        for start, _, attempts in self.pages(partition):
            # Page ids stay unique across retries: attempt a of page p.
            page_id = self.first_page_id + start // self.page_size * (self.retries + 1)
            for attempt, asked_at, status, body in attempts:
                yield (page_id + attempt, self.resource, start, self.page_size, False, asked_at,
                       status, body)


class ApiPageStreamReader(ApiRequests, DataSourceStreamReader):
    """Pages of records added since the last run; ``first_record`` sets where to begin.

    The collection must be ordered so that new documents come last (by id).  A request
    that no attempt answers stops the stream, and the next run begins with it.
    """

    def __init__(self, options: dict):
        super().__init__(options)
        self.first_record = int(options.get("first_record", 0))

    def initialOffset(self) -> dict:
        return {"record": self.first_record}

    def latestOffset(self) -> dict:
        return {"record": max(self.count(), self.first_record)}

    def partitions(self, start: dict, end: dict) -> list[RecordRange]:
        return self.ranges(start["record"], end["record"])

    def read(self, partition: RecordRange) -> Iterator[tuple]:
        for start, limit, attempts in self.pages(partition):
            for attempt, asked_at, status, body in attempts:
                page_id = self.first_page_id + start * (self.retries + 1) + attempt
                yield page_id, self.resource, start, limit, False, asked_at, status, body
            if not _complete(status, body):
                raise ConnectionError(f"no answer for {self.resource} from record {start} on")


class ApiDocumentReader(ApiRequests, DataSourceReader):
    """Documents, with a lower bound on ``date`` and an equal ``type`` sent to the source.

    Spark applies all filters once more, so a source may answer more than was asked for.
    """

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (GreaterThanOrEqual, GreaterThan, EqualTo)) and f.attribute == (
                    "date",):
                self.filters[DATE_PARAMETER] = max(
                    self.filters.get(DATE_PARAMETER, ""), f.value.isoformat())
            elif isinstance(f, EqualTo) and f.attribute == ("type",):
                self.filters[TYPE_PARAMETER] = f.value
            yield f

    def partitions(self) -> list[RecordRange]:
        return self.ranges(0, self.count())

    def read(self, partition: RecordRange) -> Iterator[tuple]:
        for start, _, attempts in self.pages(partition):
            *_, (_, _, status, body) = attempts
            if not _complete(status, body):
                raise ConnectionError(f"no answer for {self.resource} from record {start} on")
            for position, document in enumerate(json.loads(body)):
                date = document.get("date")
                yield (self.resource, start, position, str(document["id"]),
                       date and dt.date.fromisoformat(date), document.get("type"),
                       json.dumps(document, ensure_ascii=False))


class ApiPageSource(DataSource):
    """Paged collection reads from the accounting API, one row per response."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return API_PAGES

    def reader(self, schema) -> ApiPageReader:
        return ApiPageReader(dict(self.options))

    def streamReader(self, schema) -> ApiPageStreamReader:
        return ApiPageStreamReader(dict(self.options))


class ApiDocumentSource(DataSource):
    """Paged collection reads from the accounting API, one row per document."""

    @classmethod
    def name(cls) -> str:
        return DOCUMENT_SOURCE_NAME

    def schema(self) -> str:
        return API_DOCUMENTS

    def reader(self, schema) -> ApiDocumentReader:
        return ApiDocumentReader(dict(self.options))


def read_api_pages(spark: SparkSession, **options: str | int) -> DataFrame:
    """Read one collection's pages from the API (see the module's options)."""
    spark.dataSource.register(ApiPageSource)
    return spark.read.format(SOURCE_NAME).options(**options).load()


def stream_api_pages(spark: SparkSession, **options: str | int) -> DataFrame:
    """One collection's pages as a stream that a restart continues."""
    spark.dataSource.register(ApiPageSource)
    return spark.readStream.format(SOURCE_NAME).options(**options).load()


def read_api_documents(spark: SparkSession, **options: str | int) -> DataFrame:
    """One collection's documents; filters on ``date`` and ``type`` reach the requests."""
    spark.dataSource.register(ApiDocumentSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format(DOCUMENT_SOURCE_NAME).options(**options).load()
