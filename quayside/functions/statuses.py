"""Status predicates for pre-stage records and stage rows."""

from quayside.functions.sql import matches, is_in
from quayside.model import Status

# Source systems vary the casing of 'unprocessed'. A run counts every variant as new, but processes only these two.
IS_WAITING = is_in("status", [Status.UNPROCESSED, "Unprocessed", Status.DEFERRED])
IS_NEW = "(" + matches("status", r"(?i)^unprocessed\z") + " IS TRUE)"
IS_BATCH_ELIGIBLE = f"({IS_NEW} OR status <=> '{Status.DEFERRED}')"

IS_FINAL = is_in(
    "status",
    [
        Status.COMPLETED,
        Status.PASSED,
        Status.BATCH_DUPLICATE,
        Status.STAGE_DUPLICATE,
        Status.ERROR,
    ],
)
IS_CDC_PENDING = "(cdc_status <=> 'UNPROCESSED')"

# Stage rows: the downstream consumer sets Completed to acknowledge a row.
IS_BUSY = f"(status <> '{Status.COMPLETED}')"
IS_KEY_PROTECTED = f"(deleted = 'Y' OR {is_in('status', [Status.IN_PROGRESS, Status.UNPROCESSED, Status.REPROCESS])})"
