"""Command-line interface: ``python -m tiermail JOB --input FOLDER --output FOLDER [settings]``."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, time

from tiermail import catalog
from tiermail.errors import TiermailError
from tiermail.session import start_session
from tiermail.settings import MISSING_REPORT_POLICIES, Settings
from tiermail.sources.outputs import Outputs

# A JDBC URL may contain a password, so read it from the environment, not the command line.
DATABASE_URL_VARIABLE = "TIERMAIL_DATABASE_URL"

log = logging.getLogger("tiermail")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return an exit code for the scheduler: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        _run_job(args.job, args.input, args.output, _build_settings(args))
    except Exception as error:
        is_unexpected = not isinstance(error, TiermailError)
        log.error("%s failed: %s", args.job, error, exc_info=is_unexpected)
        return 1
    log.info("%s finished; its results are in %s", args.job, args.output)
    return 0


def _run_job(name: str, in_dir: str, out_dir: str, settings: Settings) -> None:
    spark = start_session(f"tiermail {name}")
    job = catalog.JOBS[name]
    if catalog.stores_output(name):
        job(spark, in_dir, out_dir, settings)
    else:
        Outputs(spark, out_dir).table(name).replace(job(spark, in_dir, settings))


def _build_settings(args: argparse.Namespace) -> Settings:
    field_names = {field.name for field in fields(Settings)}
    overrides = {
        name: value for name, value in vars(args).items() if name in field_names
    }
    for name in overrides.keys() & {"subjects", "list_ids", "source_names", "rules"}:
        overrides[name] = dict(overrides[name])
    return Settings(database_url=os.environ.get(DATABASE_URL_VARIABLE), **overrides)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {catalog.get_job_description(name)}" for name in catalog.JOBS
    )
    parser = argparse.ArgumentParser(
        prog="tiermail",
        description="Tiered member address lists and inbound mail triage.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    kv_opts = {"type": _parse_key_value, "action": "append"}
    time_opts = {"type": time.fromisoformat, "metavar": "HH:MM"}
    date_opts = {"type": date.fromisoformat, "metavar": "DATE"}

    parser.add_argument(
        "job", choices=catalog.JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder for results and saved progress"
    )

    add = parser.add_argument_group("site").add_argument
    add("--staff-domain", help="domain whose addresses never reach a list")
    add("--active-status", type=int, help="status id of accounts in good standing")
    add("--report-sender", help="address that genuine reports come from")
    add("--export-time", help="when the nightly exports start", **time_opts)
    add("--sync-time", help="when the nightly sync runs", **time_opts)
    add(
        "--subject",
        dest="subjects",
        metavar="TIER=TEXT",
        help="a tier's report subject",
        **kv_opts,
    )
    add(
        "--list-id",
        dest="list_ids",
        metavar="TIER=ID",
        help="a tier's target list id",
        **kv_opts,
    )
    add(
        "--source-name",
        dest="source_names",
        metavar="TABLE[.COLUMN]=NAME",
        help="what the site calls an account table or column",
        **kv_opts,
    )
    add(
        "--branch",
        dest="branches",
        type=int,
        action="append",
        help="a branch that must report",
    )

    add = parser.add_argument_group("policy").add_argument
    add(
        "--on-missing",
        choices=MISSING_REPORT_POLICIES,
        help="what a missing report does",
    )
    add(
        "--trusted-reports-only",
        action="store_true",
        help="ignore reports from other senders",
    )
    add(
        "--rule",
        dest="rules",
        metavar="NAME=SQL",
        help="a detection rule of your own",
        **kv_opts,
    )
    add(
        "--inactive-rule",
        dest="inactive_rules",
        action="append",
        metavar="TIER",
        help="a tier whose rule is switched off",
    )
    add(
        "--require-rule-hit",
        action=argparse.BooleanOptionalAction,
        help="whether malicious mail needs a rule hit to be quarantined",
    )
    add("--train-before", help="models learn from mail before this date", **date_opts)

    add = parser.add_argument_group("sources").add_argument
    add(
        "--lists-dir", help="output folder of a sync, to use its lists as the live ones"
    )
    add("--mail-dir", help="folder of BRANCH/NUMBER.eml files, to use as the inbox")
    add("--source-dir", help="folder of the account tables, if they lie apart")

    add = parser.add_argument_group("run").add_argument
    add("--run-id", help="name of this run, so that a restart skips finished stages")
    add(
        "--redo",
        dest="redo_dates",
        action="append",
        help="a date to rebuild",
        **date_opts,
    )
    add("--batch-bytes", type=int, help="input per streaming batch")
    add("--poll-interval", help="keep a stream running, such as '30 seconds'")
    return parser
