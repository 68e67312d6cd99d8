"""Call external services (the monitoring API, a language model, a webhook) from the executors."""

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Posts a request body and returns the HTTP status and response body.
Transport = Callable[[str], tuple[int, str]]

# Responses can be large, so the Python worker yields them in small batches.
_CALLS_PER_BATCH = 64


@dataclass(frozen=True)
class HttpTransport:
    """A ``Transport`` that posts JSON to one URL, with an optional bearer token."""

    url: str = field(repr=False)
    token: str | None = field(default=None, repr=False)
    timeout_seconds: float = 30

    def __call__(self, body: str) -> tuple[int, str]:
        request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        if self.token:
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as http_error:
            return http_error.code, http_error.read().decode(errors="replace")


def build_rpc_body(method: str, params: str, request_id: int | str) -> str:
    """Build a JSON-RPC 2.0 request body. ``params`` is a JSON string."""
    return json.dumps(
        {
            "jsonrpc": "2.0",
            "method": method,
            "params": json.loads(params),
            "id": request_id,
        }
    )


def call_per_row(
    rows: DataFrame,
    client_factory: Callable[[], Callable[..., dict]],
    arg_cols: Sequence[str | Column],
    result_schema: str | None,
    concurrency: int,
    *,
    keep: Sequence[str],
    subject: Column,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Make one remote call per row, using at most ``concurrency`` concurrent tasks.

    Each task creates a callable with ``client_factory()`` and passes it the values of ``arg_cols``. The callable
    returns a dict whose entries become the columns declared in ``result_schema``. Exceptions are caught per row and
    reported in the ``error`` column. Only the input columns listed in ``keep`` are passed through.

    Rows are hash-partitioned by ``subject`` and processed in ``order`` within each partition. The ``sender`` column
    is the partition ID; ``turn`` starts at 1 and increments whenever the subject changes within a partition.

    Spark repeats the calls whenever it recomputes the result, so materialize it before use.
    """
    response_schema = StructType.fromDDL(
        ", ".join(filter(None, [result_schema, "error string, turn bigint"]))
    )
    arrow_schema = to_arrow_schema(response_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client, subject_seq, prev_subject = None, 0, None
        for batch in batches:
            for offset in range(0, batch.num_rows, _CALLS_PER_BATCH):
                request_batch = batch.slice(offset, _CALLS_PER_BATCH)
                responses = []
                for current_subject, args in zip(
                    request_batch["_subject"].to_pylist(),
                    request_batch["_arguments"].to_pylist(),
                ):
                    subject_seq = subject_seq + (current_subject != prev_subject)
                    prev_subject = current_subject
                    try:
                        client = client or client_factory()
                        responses.append(
                            {**client(*args.values()), "turn": subject_seq}
                        )
                    except Exception as error:
                        responses.append(
                            {
                                "error": f"{type(error).__name__}: {error}",
                                "turn": subject_seq,
                            }
                        )
                passthrough_batch = request_batch.select([*keep, "sender"])
                response_batch = pa.RecordBatch.from_pylist(responses, arrow_schema)
                yield pa.record_batch(
                    passthrough_batch.columns + response_batch.columns,
                    passthrough_batch.schema.names + arrow_schema.names,
                )

    keyed_df = rows.withColumn("_subject", F.xxhash64(subject)).withColumns(
        {
            "sender": F.pmod("_subject", F.lit(concurrency)).cast("int"),
            "_arguments": F.struct(*arg_cols),
        }
    )
    partitioned_df = keyed_df.repartitionById(
        concurrency, "sender"
    ).sortWithinPartitions(*order, "_subject")
    requests_df = partitioned_df.select(*keep, "sender", "_subject", "_arguments")
    return requests_df.mapInArrow(
        process_partition,
        StructType(requests_df.schema.fields[:-2] + response_schema.fields),
    )
