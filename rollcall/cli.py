"""Command-line interface: ``report`` runs the pipeline on files; ``run`` runs a job on tables."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from rollcall.operators.counts import DEFAULT_TOP_K
from rollcall.operators.runs import ReportSections
from rollcall.plans.catalog import all_jobs
from rollcall.report import Report, run_report
from rollcall.session import build_session
from rollcall.sources.download import SCHEME_HANDLERS, DownloadOptions
from rollcall.storage.workspace import new_folder


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollcall", description="Count the names in forum feeds."
    )
    subparsers = parser.add_subparsers(required=True)

    report_parser = subparsers.add_parser(
        "report", help="download the subscribed feeds and report on them"
    )
    report_parser.add_argument(
        "--subscriptions",
        nargs="+",
        required=True,
        help="subscription files, folders or globs",
    )
    report_parser.add_argument(
        "--dictionary", required=True, help="the folder of dictionary files"
    )
    report_parser.add_argument(
        "--out", help="the folder in which to keep the report and its downloads"
    )
    report_parser.add_argument(
        "--top-k",
        type=_parse_positive_int,
        default=DEFAULT_TOP_K,
        help="entities to list",
    )
    report_parser.add_argument(
        "--timeout",
        type=float,
        default=DownloadOptions.timeout,
        help="seconds per download",
    )
    report_parser.add_argument(
        "--schemes",
        nargs="+",
        choices=SCHEME_HANDLERS,
        default=DownloadOptions.schemes,
        help="the kinds of url that may be opened",
    )
    report_parser.add_argument(
        "--max-bytes",
        type=_parse_positive_int,
        help="fail feeds that are larger than this",
    )
    report_parser.add_argument(
        "--max-warnings",
        type=_parse_positive_int,
        default=100,
        help="issues to print; all are stored",
    )
    report_parser.set_defaults(command=_report)

    run_parser = subparsers.add_parser("run", help="run a job over a folder of tables")
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="see the jobs command"
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--out", help="the folder for what the job stores; give it again to resume"
    )
    run_parser.add_argument(
        "--top-k", type=_parse_positive_int, help="the length of the job's top lists"
    )
    run_parser.add_argument(
        "--save", help="a new folder for the result, which is otherwise shown"
    )
    run_parser.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    run_parser.set_defaults(command=_run_job, refuse=run_parser.error)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _report(options: argparse.Namespace) -> int:
    spark = build_session()
    report = run_report(
        spark,
        options.subscriptions,
        options.dictionary,
        options.out or new_folder(spark, "report"),
        options.top_k,
        DownloadOptions(options.timeout, options.max_bytes, tuple(options.schemes)),
    )
    _print_issues(report, options.max_warnings)
    lines = report.lines().orderBy("line_no").collect()
    if not lines:
        print("error: there is nothing to report", file=sys.stderr)
        return 1
    label_width = max(len(line.label) for line in lines)
    for section in ReportSections._fields:
        print(section.replace("_", " ").capitalize())
        for line in lines:
            if line.section == section:
                print(f"  {line.label:<{label_width}} {line.value:>12,}")
    return 0


def _print_issues(report: Report, max_warnings: int) -> None:
    for issue in report.issues.orderBy("code", "subject").take(max_warnings):
        feed = "" if issue.url is None else f": {issue.name!r} ({issue.url})"
        error = "" if issue.error is None else f": {issue.error}"
        print(f"warning: {issue.code}: {issue.subject}{feed}{error}", file=sys.stderr)
    if (n_omitted := report.issues.count() - max_warnings) > 0:
        print(
            f"warning: {n_omitted:,} more in the report's table of issues",
            file=sys.stderr,
        )


def _run_job(options: argparse.Namespace) -> int:
    job = all_jobs()[options.job]
    job_kwargs = {}
    for flag, name, value in (
        ("--out", "out_dir", options.out),
        ("--top-k", "k", options.top_k),
    ):
        if value is not None:
            if name not in inspect.signature(job).parameters:
                options.refuse(f"{options.job} does not take {flag}")
            job_kwargs[name] = value
    result = job(build_session(), options.data, **job_kwargs)
    if options.save:
        result.write.save(options.save, options.format, header=True)
    else:
        result.show(truncate=60)
    return 0


def _list_jobs(options: argparse.Namespace) -> int:
    sys.stdout.write(
        "".join(f"{name:<29} {job.__doc__}\n" for name, job in all_jobs().items())
    )
    return 0
