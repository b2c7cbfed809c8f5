"""Command line for spark-submit: build, reload, question and export the warehouse.

    python -m chronostar build SOURCE_DIR WAREHOUSE [--scope 69 | --scope ARA | --scope 01,69] [--run-date 2026-07-01]
    python -m chronostar reload SOURCE_DIR WAREHOUSE [--scope 69] [--run-date 2026-10-31]
    python -m chronostar revert SOURCE_DIR WAREHOUSE SINCE UNTIL [--run-date 2026-10-31]
    python -m chronostar acquire SOURCE_DIR WAREHOUSE [--scope 69]
    python -m chronostar version WAREHOUSE [--scope 69] [--run-date 2026-07-01]
    python -m chronostar ask WAREHOUSE QUESTION [--to OUTPUT]
    python -m chronostar timeline WAREHOUSE SIRET [--to OUTPUT]
    python -m chronostar export WAREHOUSE TABLE OUTPUT
    python -m chronostar stream SOURCE_DIR WAREHOUSE UPDATES_DIR CHECKPOINT [--scope 69] [--once] [--files-per-batch N]

``SOURCE_DIR`` holds the register tables as ``<name>.parquet``; ``WAREHOUSE``
is the warehouse root folder.  ``acquire`` and ``version`` run the two stages of a
build alone.  Counts, stage times and answers are printed as JSON; ``--to`` writes an
answer as Parquet instead, for those too long to print.
"""

from __future__ import annotations

import argparse
import json
from datetime import date, datetime, timezone

from chronostar import contract as C


def _scope(text: str | None):
    if not text:
        return None
    parts = [p.strip() for p in text.split(",") if p.strip()]
    return parts[0] if len(parts) == 1 else parts


def _moment(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None, spark=None) -> dict:
    parser = argparse.ArgumentParser(prog="chronostar")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="stage, version, check and publish the star for a scope")
    b.add_argument("source_dir")
    b.add_argument("warehouse")
    b.add_argument("--scope", default=None)
    b.add_argument("--run-date", type=date.fromisoformat, default=C.RELEASE_DATE)
    r = sub.add_parser("reload", help="merge the period_updates feed into the published star")
    r.add_argument("source_dir")
    r.add_argument("warehouse")
    r.add_argument("--run-date", type=date.fromisoformat, default=C.UPDATES_RUN_DATE)
    r.add_argument("--scope", default=None, help="departments to take deliveries for; by default those the star covers")
    w = sub.add_parser("revert", help="take what was delivered in an interval back out of the published star")
    w.add_argument("source_dir")
    w.add_argument("warehouse")
    w.add_argument("since", type=_moment, help="such as 2026-08-10 or 2026-08-10T06:00, in UTC")
    w.add_argument("until", type=_moment, help="first moment after the interval")
    w.add_argument("--run-date", type=date.fromisoformat, default=C.UPDATES_RUN_DATE)
    a = sub.add_parser("acquire", help="stage the publishable periods of a scope, in place of what it had")
    a.add_argument("source_dir")
    a.add_argument("warehouse")
    a.add_argument("--scope", default=None)
    v = sub.add_parser("version", help="version staged periods into the published star")
    v.add_argument("warehouse")
    v.add_argument("--scope", default=None)
    v.add_argument("--run-date", type=date.fromisoformat, default=C.RELEASE_DATE)
    q = sub.add_parser("ask", help="answer a question from the published star")
    q.add_argument("warehouse")
    q.add_argument("question", help="such as top-sectors; an unknown one lists all")
    q.add_argument("--to", default=None, help="new folder to write the answer to")
    t = sub.add_parser("timeline", help="all versions of one establishment")
    t.add_argument("warehouse")
    t.add_argument("siret")
    t.add_argument("--to", default=None, help="new folder to write the answer to")
    e = sub.add_parser("export", help="export staging or a published star table as camelCase ZSTD Parquet")
    e.add_argument("warehouse")
    e.add_argument("table", choices=["staging", *C.STAR_TABLES])
    e.add_argument("output")
    st = sub.add_parser("stream", help="apply delivery files arriving in a folder to the published star")
    st.add_argument("source_dir", help="folder of etab_stock and etab_history")
    st.add_argument("warehouse")
    st.add_argument("updates_dir", help="folder where period files arrive")
    st.add_argument("checkpoint", help="shared folder for the stream's progress")
    st.add_argument("--once", action="store_true", help="process the files present, then stop")
    st.add_argument("--files-per-batch", type=int, default=None)
    st.add_argument("--run-date", type=date.fromisoformat, default=C.UPDATES_RUN_DATE)
    st.add_argument("--scope", default=None, help="departments to take deliveries for; by default those the star covers")
    args = parser.parse_args(argv)

    from chronostar.plans.warehouse import Warehouse, export_table_parquet
    from chronostar.session import build_session
    from chronostar.sources.register import Register

    spark = spark or build_session()
    wh = Warehouse(spark, args.warehouse)
    if args.command == "build":
        reg = Register(spark, args.source_dir)
        rep = wh.build(reg.stock, reg.history, _scope(args.scope), args.run_date)
        out = {"published": rep.published, "snapshot": rep.snapshot_id, "staged_rows": rep.staged_rows,
               "fact_rows": rep.fact_rows, "gate": rep.gate, "seconds": rep.seconds}
    elif args.command == "reload":
        reg = Register(spark, args.source_dir)
        rep = wh.apply_updates(reg.stock, reg.history, reg.updates, args.run_date, _scope(args.scope))
        out = {"published": rep.published, "snapshot": rep.snapshot_id, "fact_rows": rep.fact_rows, "gate": rep.gate}
    elif args.command == "revert":
        reg = Register(spark, args.source_dir)
        rep = wh.revert_deliveries(reg.stock, reg.history, args.since, args.until, args.run_date)
        out = {"published": rep.published, "snapshot": rep.snapshot_id, "fact_rows": rep.fact_rows, "gate": rep.gate}
    elif args.command == "acquire":
        reg = Register(spark, args.source_dir)
        wh.acquire(reg.stock, reg.history, _scope(args.scope))
        out = {"staged_rows": wh.staged(_scope(args.scope)).count()}
    elif args.command == "version":
        rep = wh.version_staging(args.run_date, _scope(args.scope))
        out = {"published": rep.published, "snapshot": rep.snapshot_id, "fact_rows": rep.fact_rows, "gate": rep.gate}
    elif args.command in ("ask", "timeline"):
        from chronostar.plans.questions import QUESTIONS, timeline

        star = wh.star_tables()
        if star is None:
            raise SystemExit("no published star")
        if args.command == "ask" and args.question not in QUESTIONS:
            raise SystemExit(f"questions are: {', '.join(QUESTIONS)}")
        answer = timeline(star, args.siret) if args.command == "timeline" else QUESTIONS[args.question](star)
        if args.to:
            answer.write.parquet(args.to)
            out = {"answer": args.to}
        else:
            out = {"answer": [row.asDict() for row in answer.toLocalIterator()]}
    elif args.command == "stream":
        from chronostar.streaming.updates_stream import UpdateStream

        reg = Register(spark, args.source_dir)
        stream = UpdateStream(spark, reg.stock, reg.history, wh, args.run_date, _scope(args.scope))
        query = stream.start(args.updates_dir, args.checkpoint, files_per_batch=args.files_per_batch, available_now=args.once)
        query.awaitTermination()
        out = {"last_batch": stream.last_batch()}
    else:
        star = wh.star_tables()
        if star is None and args.table != "staging":
            raise SystemExit("no published star")
        export_table_parquet(wh.staged().select(*C.STAGING_COLUMNS) if args.table == "staging" else star.table(args.table), args.output)
        out = {"exported": args.table, "to": args.output}
    print(json.dumps(out, default=str))
    return out


if __name__ == "__main__":
    main()
