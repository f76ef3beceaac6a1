"""Exactly-once processing of pending requests across job reruns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from replaylake.functions.rules import null_as_false
from replaylake.operators.admission import get_rejected_requests
from replaylake.sources.requests import get_requests_by_kind
from replaylake.sources.snapshots import Draft, Snapshot


class RequestBatch:
    """Pending requests of the kinds handled by one job. Output tables are named after the first kind.

    Requests are removed from the journal in the same snapshot that commits their changes, so reruns are idempotent.
    That snapshot also stores the job's report, so it can be recovered if a run stops before returning it.
    """

    def __init__(self, site: Snapshot, *kinds: str):
        self._site, self._kinds = site, kinds
        self._report = f"{kinds[0]}_report"
        self._refusals = f"refused_{kinds[0]}"

    @property
    def is_handled(self) -> bool:
        """Whether a previous run wrote a report and no new requests are pending."""
        return (
            self._report in self._site
            and get_requests_by_kind(self._site, *self._kinds).isEmpty()
        )

    @property
    def last_report(self) -> DataFrame:
        return self._site[self._report]

    def close(
        self,
        draft: Draft,
        report: DataFrame,
        tables: Mapping[str, DataFrame] | None = None,
        *,
        append: Mapping[str, DataFrame] | None = None,
        screened: DataFrame | None = None,
    ) -> DataFrame:
        """Write the job's tables and report, remove this batch from the journal, and return the report.

        Requests in `screened` with a non-null `outcome` are appended to `refused_<kind>`.
        """
        remaining_requests = self._site["site_requests"].filter(
            ~null_as_false(col("kind").isin(*self._kinds))
        )
        rejections = (
            {}
            if screened is None
            else {self._refusals: get_rejected_requests(screened)}
        )
        overwrites = {
            **(tables or {}),
            self._report: report,
            "site_requests": remaining_requests,
        }
        draft.write_all(overwrites, append={**(append or {}), **rejections})
        return draft[self._report]
