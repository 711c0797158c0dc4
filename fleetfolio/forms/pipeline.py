"""End-to-end job for the store keyed by code: sync forms, apply pending writes and search."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from fleetfolio.forms.requests import apply_requests
from fleetfolio.forms.search import SearchResult, find_in_store
from fleetfolio.forms.stores import BY_CODE
from fleetfolio.forms.sync import sync_forms
from fleetfolio.sources.folders import prepare_replacement, list_visible_names

log = logging.getLogger(__name__)


def refresh_and_search(
    listings_df: DataFrame,
    details_df: DataFrame,
    requests_df: DataFrame,
    location: str,
    reports_path: str,
    term: str,
    template_attr: str = BY_CODE.template,
) -> SearchResult:
    """Sync the store at `location`, apply the requests, and search the fields in `template_attr` for `term`.

    Writes `skipped` forms, `rejected` requests and `matches` (as JSON Lines) under `reports_path`. The `matches`
    folder isn't created until there is a match. Rerunning the job, for example after an interruption, produces
    the same items and matches.
    """
    sync_forms(listings_df, details_df, location, f"{reports_path}/skipped")
    items_df = apply_requests(
        requests_df, BY_CODE, location, f"{reports_path}/rejected"
    )
    result = find_in_store(items_df, term, replace(BY_CODE, template=template_attr))
    log.info("%s", result)
    if result.matched or list_visible_names(
        items_df.sparkSession, reports_path, "matches"
    ):
        commit_replacement = prepare_replacement(
            result.matches.select("doc"), reports_path, "matches", format="text"
        )
        commit_replacement()
    return result
