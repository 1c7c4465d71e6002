"""Search and download services, backed by live HTTP requests or a table of recorded responses."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from foliolake.functions.identifiers import DOWNLOAD_ENDPOINT, SEARCH_ENDPOINT
from foliolake.operators.retry import (
    DOWNLOAD_RETRY,
    SEARCH_RETRY,
    RetryPolicy,
    AttemptError,
    format_error,
    map_rows_with_retry,
)
from foliolake.operators.skew import get_task_count
from foliolake.sources import http
from foliolake.sources.raw import INVALID_KEY_ERRORS, RawFolder

NO_STATUS = 0


@dataclass(frozen=True)
class Decoder:
    """Decodes a response body to ``value_type``. A None result marks the body as invalid and fails the attempt."""

    read: Callable[[bytes | str], Any]
    value_type: str

    def column(self, body: Column) -> Column:
        """Apply `read` to a column of response bodies."""
        arrow_type = to_arrow_type(DataType.fromDDL(self.value_type))

        @F.arrow_udf(self.value_type)
        def decode(bodies: pa.Array) -> pa.Array:
            values = [
                None if content is None else self.read(content)
                for content in bodies.to_pylist()
            ]
            return pa.array(values, arrow_type)

        return decode(body)


class _Checksum(Decoder):
    def column(self, body: Column) -> Column:
        size = F.octet_length(body)
        digest = F.sha2(body, 256)
        return F.when(body.isNotNull(), F.struct(size, digest)).cast(self.value_type)


# Reduces a body to its size and SHA-256 digest in the task that receives it, for callers that do not need the bytes.
CHECKSUM = _Checksum(
    lambda content: (len(content), hashlib.sha256(content).hexdigest()),
    "struct<size_bytes: bigint, content_sha256: string>",
)


class Service(Protocol):
    """Interface for fetching responses to a DataFrame of requests."""

    def get(
        self, requests: DataFrame, retry: RetryPolicy, decoder: Decoder | None = None
    ) -> DataFrame:
        """Request each row's ``url``, retrying until it returns status 200 and a body that the decoder accepts.

        Adds the columns attempts, status_code (from the last attempt, or 0 if it had no status) and body,
        which is null if and only if every attempt failed.
        """

    def land(
        self, requests: DataFrame, retry: RetryPolicy, raw_folder: RawFolder
    ) -> DataFrame:
        """Like `get`, but write each body to the raw folder under all of the row's ``keys``.

        Returns one row per key, with storage_path, attempts, status_code, is_answered and landing_error.
        """


@dataclass(frozen=True)
class HttpService:
    """Sends HTTP requests from the executors. ``connections`` limits the number of concurrent connections."""

    transport: http.Transport = field(default_factory=http.Client)
    timeout: float = 60.0
    connections: int | None = None

    def get(
        self, requests: DataFrame, retry: RetryPolicy, decoder: Decoder | None = None
    ) -> DataFrame:
        """See `Service.get`."""

        def fetch(url: str) -> tuple[int, Any]:
            content = http.whole(self._open(url))
            body = decoder.read(content) if decoder else content
            if body is None:
                raise AttemptError("bad body", (http.OK, None))
            return http.OK, body

        return self._ask(
            requests, fetch, ["url"], decoder.value_type if decoder else "binary", retry
        )

    def land(
        self, requests: DataFrame, retry: RetryPolicy, raw_folder: RawFolder
    ) -> DataFrame:
        """See `Service.land`. Each body is streamed to its file in chunks and never passes through Spark."""

        def download(url: str, keys: list[str]) -> tuple[int, list[str | None]]:
            chunks = http.iter_body_chunks(self._open(url))
            try:
                for key in keys:
                    raw_folder.put(key, chunks)
                    chunks = raw_folder.parts_of(key)
            except INVALID_KEY_ERRORS as error:
                return http.OK, [format_error(error)]
            return http.OK, [None]

        responses = self._ask(
            requests, download, ["url", "keys"], "array<string>", retry
        )
        status_columns = {
            "is_answered": F.col("body").isNotNull(),
            "landing_error": F.get("body", 0),
        }
        return (
            responses.withColumns(status_columns)
            .withColumn("storage_path", F.explode("keys"))
            .drop("body")
        )

    def _open(self, url: str) -> http.Body:
        status, body = self.transport(url, self.timeout)
        if status != http.OK:
            raise AttemptError(f"status {status}", (status, None))
        return body

    def _ask(
        self,
        requests: DataFrame,
        func: Callable[..., Any],
        input_cols: list[str],
        body_type: str,
        retry: RetryPolicy,
    ) -> DataFrame:
        repartitioned = requests.repartition(
            self.connections or requests.sparkSession.sparkContext.defaultParallelism
        )
        responses = map_rows_with_retry(
            repartitioned,
            func,
            input_cols,
            f"struct<status_code: int, body: {body_type}>",
            retry,
        )
        status_code = F.coalesce("value.status_code", F.lit(NO_STATUS)).alias(
            "status_code"
        )
        return responses.select(
            *requests.columns, "attempts", status_code, "value.body"
        )


@dataclass(frozen=True)
class RecordedService:
    """Replays responses from a table with one row per ``key`` and attempt. Unrecorded attempts count as failures."""

    replies: DataFrame
    key: str
    body: str

    def answers(self, retry: RetryPolicy, decoder: Decoder | None = None) -> DataFrame:
        """Return the final response for each key: its first success, or else its last allowed attempt, if recorded."""
        attempts = self.replies.where(F.col("attempt").between(1, retry.tries))
        empty_body = F.lit(b"").cast(attempts.schema[self.body].dataType)
        body = F.when(
            F.col("status_code") == http.OK, F.coalesce(self.body, empty_body)
        )
        if decoder:
            body = decoder.column(body)
        attempts = attempts.select(
            self.key,
            F.col("attempt").alias("attempts"),
            "status_code",
            body.alias("body"),
        )
        is_terminal = F.col("body").isNotNull() | (F.col("attempts") == retry.tries)
        final_response = F.min_by(
            F.struct("attempts", "status_code", "body"),
            F.when(is_terminal, F.col("attempts")),
        )
        return (
            attempts.groupBy(self.key)
            .agg(final_response.alias("reply"))
            .select(self.key, "reply.*")
        )

    def get(
        self, requests: DataFrame, retry: RetryPolicy, decoder: Decoder | None = None
    ) -> DataFrame:
        """See `Service.get`. The ``key`` column is the join key and must be unique in ``requests``."""
        joined = requests.join(self.answers(retry, decoder), self.key, "left")
        return joined.fillna({"attempts": retry.tries, "status_code": NO_STATUS})

    def land(
        self, requests: DataFrame, retry: RetryPolicy, raw_folder: RawFolder
    ) -> DataFrame:
        """See `Service.land`."""
        # Write cost scales with file count rather than bytes, so set the partition count instead of relying on AQE.
        responses = self.get(
            requests.repartition(get_task_count(requests.sparkSession), self.key), retry
        )
        files = responses.withColumnRenamed("body", "content").withColumn(
            "is_answered", F.col("content").isNotNull()
        )
        return raw_folder.land(files.withColumn("storage_path", F.explode("keys")))


@dataclass(frozen=True)
class Catalog:
    """A paper catalog's search and download services, with their endpoints and retry policies.

    ``full_ids`` preserves a 'v' inside a paper ID. Enable it for new lakes; it changes the IDs in existing ones.
    """

    search: Service = field(default_factory=HttpService)
    downloads: Service = field(default_factory=HttpService)
    search_endpoint: str = SEARCH_ENDPOINT
    download_endpoint: str = DOWNLOAD_ENDPOINT
    search_retry: RetryPolicy = SEARCH_RETRY
    download_retry: RetryPolicy = DOWNLOAD_RETRY
    full_ids: bool = False

    def __post_init__(self) -> None:
        for endpoint in (self.search_endpoint, self.download_endpoint):
            if not endpoint.startswith(("http://", "https://")):
                raise ValueError(
                    f"A catalog endpoint must be an HTTP address, got {endpoint!r}"
                )


def build_recorded_search_service(feed_responses: DataFrame) -> RecordedService:
    """Build a search service that replays recorded feed responses."""
    return RecordedService(feed_responses, key="search_id", body="body")


def build_recorded_download_service(pdf_responses: DataFrame) -> RecordedService:
    """Build a download service that replays recorded PDF responses."""
    return RecordedService(pdf_responses, key="url", body="content")
