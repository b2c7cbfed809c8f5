"""Names, schemas and code lists shared by every job.

The register sources keep their camelCase column names; the warehouse tables
(staging, fact and the four dimensions) have fixed snake_case names and types
that downstream readers rely on.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import types as T

# Date of the register release the sources describe; the default run date of
# the versioning and of every "now" analysis.
RELEASE_DATE = date(2026, 7, 1)
# Run date of the monthly reload that merges the update feed.
UPDATES_RUN_DATE = date(2026, 10, 31)
# Earliest plausible period start; older starts are rejected.
MIN_START = date(1900, 1, 1)
# Past date of the snapshot comparisons.
SNAPSHOT_PAST_DATE = date(2020, 1, 1)
# Year range of the yearly dynamics reports.
FIRST_REPORT_YEAR = 2015
LAST_REPORT_YEAR = 2026

# Defaults given to missing attributes before versioning.
DEFAULT_ETAT = "A"
DEFAULT_CODE_APE = "00000"
DEFAULT_CODE_COMMUNE = "99999"
DEFAULT_NOMENCLATURE = "Inconnu"
DEFAULT_CODE_TRANCHE = "99"
DEFAULT_DEPARTEMENT = "99"
UNKNOWN_LABEL = "Inconnu / Non renseigné"

# Register placeholders.
NOT_REPORTED_BAND = "NN"
NOT_PUBLISHED = "[ND]"
PUBLISHABLE = "O"

# Headcount band codes of the register and their labels, in code order.
BAND_LABELS = {
    "NN": "non renseigné",
    "00": "0 salarié",
    "01": "1-2",
    "02": "3-5",
    "03": "6-9",
    "11": "10-19",
    "12": "20-49",
    "21": "50-99",
    "22": "100-199",
    "31": "200-249",
    "32": "250-499",
    "41": "500-999",
    "42": "1000-1999",
    "51": "2000-4999",
    "52": "5000-9999",
    "53": "10000+",
}

# Lower and upper headcount of each band, used to estimate jobs; the open top
# band counts 10,000 for both.
BAND_BOUNDS = {
    "00": (0, 0),
    "01": (1, 2),
    "02": (3, 5),
    "03": (6, 9),
    "11": (10, 19),
    "12": (20, 49),
    "21": (50, 99),
    "22": (100, 199),
    "31": (200, 249),
    "32": (250, 499),
    "41": (500, 999),
    "42": (1000, 1999),
    "51": (2000, 4999),
    "52": (5000, 9999),
    "53": (10000, 10000),
}

# Departments of the Auvergne-Rhône-Alpes region, selectable as scope "ARA".
REGIONS = {
    "ARA": ("01", "03", "07", "15", "26", "38", "42", "43", "63", "69", "73", "74"),
}

# ---------------------------------------------------------------- sources

STOCK_SCHEMA = T.StructType(
    [
        T.StructField("siret", T.StringType()),
        T.StructField("siren", T.StringType()),
        T.StructField("nic", T.StringType()),
        T.StructField("statutDiffusionEtablissement", T.StringType()),
        T.StructField("dateCreationEtablissement", T.DateType()),
        T.StructField("trancheEffectifsEtablissement", T.StringType()),
        T.StructField("anneeEffectifsEtablissement", T.IntegerType()),
        T.StructField("activitePrincipaleEtablissement", T.StringType()),
        T.StructField("nomenclatureActivitePrincipaleEtablissement", T.StringType()),
        T.StructField("etablissementSiege", T.BooleanType()),
        T.StructField("numeroVoieEtablissement", T.StringType()),
        T.StructField("typeVoieEtablissement", T.StringType()),
        T.StructField("libelleVoieEtablissement", T.StringType()),
        T.StructField("codePostalEtablissement", T.StringType()),
        T.StructField("codeCommuneEtablissement", T.StringType()),
        T.StructField("libelleCommuneEtablissement", T.StringType()),
        T.StructField("etatAdministratifEtablissement", T.StringType()),
        T.StructField("dateDebut", T.DateType()),
        T.StructField("denominationUsuelleEtablissement", T.StringType()),
        T.StructField("enseigne1Etablissement", T.StringType()),
        T.StructField("caractereEmployeurEtablissement", T.StringType()),
        T.StructField("dateDernierTraitementEtablissement", T.TimestampType()),
        T.StructField("complementAdresseEtablissement", T.StringType()),
        T.StructField("indiceRepetitionEtablissement", T.StringType()),
        T.StructField("codeCedexEtablissement", T.StringType()),
        T.StructField("codePaysEtrangerEtablissement", T.StringType()),
        T.StructField("activitePrincipaleRegistreMetiersEtablissement", T.StringType()),
        T.StructField("coordonneeLambertAbscisseEtablissement", T.StringType()),
        T.StructField("coordonneeLambertOrdonneeEtablissement", T.StringType()),
        T.StructField("identifiantAdresseEtablissement", T.StringType()),
    ]
)

_HISTORY_FIELDS = [
    T.StructField("siret", T.StringType()),
    T.StructField("siren", T.StringType()),
    T.StructField("nic", T.StringType()),
    T.StructField("dateFin", T.DateType()),
    T.StructField("dateDebut", T.DateType()),
    T.StructField("etatAdministratifEtablissement", T.StringType()),
    T.StructField("changementEtatAdministratifEtablissement", T.BooleanType()),
    T.StructField("enseigne1Etablissement", T.StringType()),
    T.StructField("enseigne2Etablissement", T.StringType()),
    T.StructField("enseigne3Etablissement", T.StringType()),
    T.StructField("changementEnseigneEtablissement", T.BooleanType()),
    T.StructField("denominationUsuelleEtablissement", T.StringType()),
    T.StructField("changementDenominationUsuelleEtablissement", T.BooleanType()),
    T.StructField("activitePrincipaleEtablissement", T.StringType()),
    T.StructField("nomenclatureActivitePrincipaleEtablissement", T.StringType()),
    T.StructField("changementActivitePrincipaleEtablissement", T.BooleanType()),
    T.StructField("caractereEmployeurEtablissement", T.StringType()),
    T.StructField("changementCaractereEmployeurEtablissement", T.BooleanType()),
]

HISTORY_SCHEMA = T.StructType(list(_HISTORY_FIELDS))

UPDATES_SCHEMA = T.StructType(
    list(_HISTORY_FIELDS)
    + [
        T.StructField("codeCommuneEtablissement", T.StringType()),
        T.StructField("libelleCommuneEtablissement", T.StringType()),
        T.StructField("trancheEffectifsEtablissement", T.StringType()),
        T.StructField("statutDiffusionEtablissement", T.StringType()),
        T.StructField("dateDernierTraitementEtablissement", T.TimestampType()),
    ]
)

PROBES_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("siret", T.StringType()),
        T.StructField("probe_date", T.DateType()),
    ]
)

# Personal-name and address columns; the privacy rule keeps them out of
# staging and of the warehouse.
PERSONAL_COLUMNS = (
    "denominationUsuelleEtablissement",
    "enseigne1Etablissement",
    "enseigne2Etablissement",
    "enseigne3Etablissement",
    "numeroVoieEtablissement",
    "typeVoieEtablissement",
    "libelleVoieEtablissement",
    "indiceRepetitionEtablissement",
    "complementAdresseEtablissement",
    "codePostalEtablissement",
    "codeCedexEtablissement",
    "coordonneeLambertAbscisseEtablissement",
    "coordonneeLambertOrdonneeEtablissement",
    "identifiantAdresseEtablissement",
)

# ---------------------------------------------------------------- staging

# History columns that versioning needs, then the stock columns added by the
# join.  Names, signs and addresses are never staged.
STAGING_HISTORY_COLUMNS = (
    "siret",
    "dateDebut",
    "dateFin",
    "etatAdministratifEtablissement",
    "activitePrincipaleEtablissement",
    "nomenclatureActivitePrincipaleEtablissement",
)
STAGING_STOCK_COLUMNS = (
    "codeCommuneEtablissement",
    "libelleCommuneEtablissement",
    "trancheEffectifsEtablissement",
)
STAGING_COLUMNS = STAGING_HISTORY_COLUMNS + STAGING_STOCK_COLUMNS
# Partition column of staging: the first two characters of the commune code.
STAGING_PARTITION = "dept"
# Id of the load that staged a row (time-ordered); versioning keeps each
# siret's latest load, so an establishment that moved department is not
# versioned twice from its old and new department's rows.
STAGING_LOAD = "load_id"

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("siret", T.StringType()),
        T.StructField("dateDebut", T.DateType()),
        T.StructField("dateFin", T.DateType()),
        T.StructField("etatAdministratifEtablissement", T.StringType()),
        T.StructField("activitePrincipaleEtablissement", T.StringType()),
        T.StructField("nomenclatureActivitePrincipaleEtablissement", T.StringType()),
        T.StructField("codeCommuneEtablissement", T.StringType()),
        T.StructField("libelleCommuneEtablissement", T.StringType()),
        T.StructField("trancheEffectifsEtablissement", T.StringType()),
        T.StructField(STAGING_LOAD, T.StringType()),
        T.StructField(STAGING_PARTITION, T.StringType()),
    ]
)

# -------------------------------------------------------------- warehouse

FACT = "fait_etablissement_version"
DIM_DATE = "dim_date"
DIM_COMMUNE = "dim_commune"
DIM_ACTIVITE = "dim_activite"
DIM_TRANCHE = "dim_tranche_effectifs"
STAR_TABLES = (FACT, DIM_DATE, DIM_COMMUNE, DIM_ACTIVITE, DIM_TRANCHE)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("siret", T.StringType(), False),
        T.StructField("valid_from", T.DateType(), False),
        T.StructField("valid_to", T.DateType(), True),
        T.StructField("is_current", T.BooleanType(), False),
        T.StructField("etat", T.StringType(), False),
        T.StructField("code_ape", T.StringType(), False),
        T.StructField("code_commune", T.StringType(), False),
        T.StructField("code_tranche", T.StringType(), True),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)
FACT_KEY = ("siret", "valid_from")

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.DateType(), False),
        T.StructField("annee", T.IntegerType(), False),
        T.StructField("trimestre", T.IntegerType(), False),
        T.StructField("mois", T.IntegerType(), False),
    ]
)
DIM_COMMUNE_SCHEMA = T.StructType(
    [
        T.StructField("code_commune", T.StringType(), False),
        T.StructField("libelle_commune", T.StringType(), False),
        T.StructField("code_departement", T.StringType(), False),
    ]
)
DIM_ACTIVITE_SCHEMA = T.StructType(
    [
        T.StructField("code_ape", T.StringType(), False),
        T.StructField("nomenclature", T.StringType(), False),
    ]
)
DIM_TRANCHE_SCHEMA = T.StructType(
    [
        T.StructField("code_tranche", T.StringType(), False),
        T.StructField("libelle", T.StringType(), False),
    ]
)

STAR_SCHEMAS = {
    FACT: FACT_SCHEMA,
    DIM_DATE: DIM_DATE_SCHEMA,
    DIM_COMMUNE: DIM_COMMUNE_SCHEMA,
    DIM_ACTIVITE: DIM_ACTIVITE_SCHEMA,
    DIM_TRANCHE: DIM_TRANCHE_SCHEMA,
}
STAR_KEYS = {
    FACT: FACT_KEY,
    DIM_DATE: ("date_id",),
    DIM_COMMUNE: ("code_commune",),
    DIM_ACTIVITE: ("code_ape",),
    DIM_TRANCHE: ("code_tranche",),
}

# Maximum text lengths of the warehouse columns.
MAX_LENGTHS = {
    FACT: {"siret": 14, "code_commune": 5, "code_ape": 10, "code_tranche": 5, "etat": 20},
    DIM_COMMUNE: {"code_commune": 5, "libelle_commune": 100, "code_departement": 3},
    DIM_ACTIVITE: {"code_ape": 10, "nomenclature": 20},
    DIM_TRANCHE: {"code_tranche": 5, "libelle": 100},
}
