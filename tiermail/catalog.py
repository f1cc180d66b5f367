"""Job registry, plus the reference SQL that defines the expected output of most jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tiermail.plans import (
    account_audits,
    estimates,
    extract,
    feed,
    learned,
    mailbox,
    nightly,
    onboarding,
    publishing,
    rosters,
    sender_audits,
    steps,
    sync,
    triage,
    triage_audits,
)
from tiermail.streaming import reports as report_streams
from tiermail.streaming import senders as sender_streams
from tiermail.streaming import triage as triage_streams

Job = Callable[..., DataFrame]

_MODULES = (
    nightly,
    onboarding,
    extract,
    sync,
    triage,
    mailbox,
    rosters,
    publishing,
    feed,
    account_audits,
    triage_audits,
    sender_audits,
    estimates,
    learned,
    triage_streams,
    report_streams,
    sender_streams,
    steps,
)

# Any function in these modules with an ``in_dir`` parameter is registered as a job.
JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and "in_dir" in inspect.signature(member).parameters
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def stores_output(name: str) -> bool:
    """Return whether the job takes an output directory."""
    return "out_dir" in inspect.signature(JOBS[name]).parameters


def get_expected_sql(name: str) -> str | None:
    """Return DuckDB SQL for the job's result under default settings.

    Returns None if the job cannot be expressed in SQL.
    """
    package = JOBS[name].__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{name}.sql"
    return (
        with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions so the query depends only on the input tables."""
    views_file = resources.files("tiermail.plans") / "sql" / "shared_views.sql"
    return f"{views_file.read_text('utf-8')}SELECT * FROM (\n{query})"
