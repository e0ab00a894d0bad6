"""Poll order API endpoints. Responses are fetched on executors and recorded unparsed."""

import hashlib
import logging
import re
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.functions.times import now
from strata.sources.secrets import MissingSettingError, require_settings

log = logging.getLogger(__name__)

SHARED_TABLE = "bronze_api"

# HTTP status codes that indicate a transient failure.
_RETRYABLE_STATUS_CODES = (429, 500, 502, 503, 504)
_POLL_SCHEMA = "endpoint string, fetched_at timestamp, http_status int, content_type string, body string"


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint that returns orders as JSON, and its target Bronze table.

    With `typed_fields`, each extra record field becomes a typed column, and the target defaults
    to a dedicated table. Otherwise extra fields are stored as strings in `bronze_api`.
    """

    name: str
    url: str
    method: str = "GET"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30
    retries: int = 3
    table: str = ""
    typed_fields: bool = False

    def __post_init__(self):
        if self.method not in ("GET", "POST"):
            raise ValueError(f"endpoint {self.name}: method must be GET or POST")
        if not self.table:
            default_table = (
                _unique_table_name(self.name) if self.typed_fields else SHARED_TABLE
            )
            object.__setattr__(self, "table", default_table)


def _unique_table_name(endpoint: str) -> str:
    """Build a table name unique to the endpoint, even among names that differ only in case."""
    if re.fullmatch("[a-z0-9_]{1,60}", endpoint):
        return f"bronze_{endpoint}_records"
    slug = re.sub("[^a-z0-9]+", "_", endpoint.lower())[:60]
    return f"bronze_{slug}_records_{hashlib.sha256(endpoint.encode()).hexdigest()[:8]}"


class Answer(NamedTuple):
    """An endpoint's HTTP response. All fields are None if no response was received."""

    http_status: int | None = None
    content_type: str | None = None
    body: str | None = None


def _fetch_once(endpoint: Endpoint) -> Answer:
    try:
        request = Request(endpoint.url, method=endpoint.method)
        for name, value in endpoint.headers.items():
            # Headers hold credentials, which must not be forwarded on a redirect to another host.
            request.add_unredirected_header(name, value)
        with urlopen(request, timeout=endpoint.timeout_seconds) as response:
            body = response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
            return Answer(response.status, response.headers["Content-Type"], body)
    except HTTPError as http_error:
        with http_error:
            return Answer(
                http_error.code, http_error.headers["Content-Type"], http_error.reason
            )
    except (OSError, HTTPException, LookupError, ValueError) as error:
        # Log only the exception type: the message may expose secrets in the URL or a header.
        log.warning(
            "no answer from endpoint %s: %s", endpoint.name, type(error).__name__
        )
        return Answer()


def ask(endpoint: Endpoint) -> Answer:
    """Request `endpoint`, retrying with exponential backoff on no response or a transient error.

    If the URL or a header is empty or has an unresolved placeholder, skip the request and return
    an empty response.
    """
    try:
        require_settings({"url": endpoint.url, **endpoint.headers})
    except MissingSettingError as error:
        log.warning("endpoint %s is not polled: %s", endpoint.name, error)
        return Answer()
    response = _fetch_once(endpoint)
    for retry in range(endpoint.retries):
        if response.http_status not in (None, *_RETRYABLE_STATUS_CODES):
            break
        time.sleep(2**retry)
        response = _fetch_once(endpoint)
    return response


def poll(
    spark: SparkSession,
    endpoints: Sequence[Endpoint],
    fetch: Callable[[Endpoint], Answer] = ask,
) -> DataFrame:
    """Return one `api_responses` row per endpoint.

    Every Spark action repeats the requests, so write the result out before using it.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_POLL_SCHEMA))

    def fetch_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                metadata = {"endpoint": endpoints[index].name, "fetched_at": now()}
                response = fetch(endpoints[index])._asdict()
                yield pa.RecordBatch.from_pylist([metadata | response], arrow_schema)

    endpoint_ids_df = spark.range(0, len(endpoints), 1, max(len(endpoints), 1))
    responses_df = endpoint_ids_df.mapInArrow(fetch_responses, _POLL_SCHEMA)
    return responses_df.select(
        F.xxhash64("endpoint", "fetched_at").alias("poll_id"), "*"
    )
