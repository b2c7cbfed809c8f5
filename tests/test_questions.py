"""Stages, questions and exports from the command line, on a warehouse made up for the test."""

from __future__ import annotations

from datetime import date

import pytest
from builders import history_rows, period, stock_rows

from chronostar.__main__ import main
from chronostar.session import scratch_path

FIRST, SECOND = "50000000000001", "50000000000002"


def test_stages_and_questions(spark):
    source, root = scratch_path(spark, "t-source"), scratch_path(spark, "t-questions")
    stock_rows(spark, [{"siret": FIRST}, {"siret": SECOND, "codeCommuneEtablissement": "01004", "libelleCommuneEtablissement": "Bourg"}]).write.parquet(f"{source}/etab_stock.parquet")
    rows = [period(FIRST, date(2016, 1, 1), "A", "10.10Z"), period(FIRST, date(2018, 1, 1), "F", "10.10Z"), period(SECOND, date(2017, 1, 1), "A", "20.20Z")]
    history_rows(spark, rows).write.parquet(f"{source}/etab_history.parquet")

    assert main(["acquire", source, root, "--scope", "69"], spark=spark) == {"staged_rows": 2}
    with pytest.raises(SystemExit, match="no published star"):
        main(["ask", root, "top-sectors"], spark=spark)
    assert main(["version", root, "--scope", "69"], spark=spark)["fact_rows"] == 2
    main(["acquire", source, root, "--scope", "01"], spark=spark)
    assert main(["version", root, "--scope", "01"], spark=spark)["fact_rows"] == 3

    ask = lambda question: main(["ask", root, question], spark=spark)["answer"]
    assert ask("active-count")[0] == {"nb_actifs": 1}
    assert ask("top-sectors") == [{"code_ape": "20.20Z", "nomenclature": "NAFRev2", "nb_etablissements": 1}]
    assert ask("top-communes") == [{"libelle_commune": "BOURG", "nb_etablissements": 1}]
    report = {(r["question"], r["item"]): r["n"] for r in ask("territory-report")}
    years = {(question, str(year)): 0 for question in ("creations", "closures") for year in range(2015, 2027)}
    assert report == years | {
        ("active_on", "2020-01-01"): 1, ("active_on", "2026-07-01"): 1, ("sector", "20.20Z"): 1, ("commune", "BOURG"): 1,
        ("band", "non renseigné"): 1, ("creations", "2016"): 1, ("creations", "2017"): 1, ("closures", "2018"): 1,
    }
    with pytest.raises(SystemExit, match="questions are: territory-report"):
        ask("unknown")
    versions = main(["timeline", root, FIRST], spark=spark)["answer"]
    assert [(v["valid_from"], v["etat"]) for v in versions] == [(date(2016, 1, 1), "A"), (date(2018, 1, 1), "F")]
    out = scratch_path(spark, "t-answer")
    main(["timeline", root, SECOND, "--to", out], spark=spark)
    assert spark.read.parquet(out).count() == 1
    out = scratch_path(spark, "t-staging")
    main(["export", root, "staging", out], spark=spark)
    assert spark.read.parquet(out).count() == 3
