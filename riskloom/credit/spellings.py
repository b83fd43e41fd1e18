"""Normalization rules that map categorical values to their canonical forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import CategoryNormalizer, capitalize
from riskloom.operators.columns import normalize_labels, parse_dates
from riskloom.sources.schemas import DATE_COLUMNS

# Known aliases (trimmed and lowercased) mapped to their canonical values.
COUNTRY = CategoryNormalizer(
    {
        "cameroun": "CMR",
        "congo": "COG",
        "guinee eq.": "GNQ",
        "tchad": "TCD",
        "gabon": "GAB",
    },
    F.upper,
)
OPERATOR = CategoryNormalizer(
    {
        "orange money": "ORANGE",
        "orangemoney": "ORANGE",
        "multi-operateur": "Mixte",
        "mtn momo": "MTN",
        "mtmmomo": "MTN",
    },
    F.upper,
)
SECTOR = CategoryNormalizer(
    {
        "agri": "Agriculture",
        "artisan": "Artisanat",
        "services": "Service",
        "negoce": "Commerce",
    },
    capitalize,
)
ZONE = CategoryNormalizer({"periurbain": "Peri-urbain", "urban": "Urbain"}, capitalize)
STATUS = CategoryNormalizer(
    {
        "encours": "En_cours",
        "actif": "En_cours",
        "en cours": "En_cours",
        "cloture": "Rembourse",
        "impaye": "Defaut",
    },
    capitalize,
)

# Normalizers for reporting, keyed by raw column name.
STANDARD_NORMALIZERS = {
    "pays": COUNTRY,
    "secteur_activite": SECTOR,
    "zone": ZONE,
    "statut_final": STATUS,
    "operateur": OPERATOR,
}

# Normalizers for modelling, keyed by joined column name. Three extra aliases prevent duplicate categories.
MODEL_NORMALIZERS = {
    "pays_x": COUNTRY.with_aliases({"rca": "CAF"}),
    "secteur_activite": SECTOR,
    "zone": ZONE,
    "statut_final": STATUS,
    "operateur": OPERATOR.with_aliases({"mtnmomo": "MTN", "mixte": "Mixte"}),
}

# Exact-match country code mapping used by apply_basic_cleaning.
BASIC_COUNTRY_CODES = {
    "cameroun": "CMR",
    "cmr": "CMR",
    "Cameroun": "CMR",
    "gab": "GAB",
    "Gabon": "GAB",
    "cog": "COG",
    "Congo": "COG",
    "congo": "COG",
    "caf": "CAF",
    "RCA": "CAF",
    "tcd": "TCD",
    "Tchad": "TCD",
    "tchad": "TCD",
    "gnq": "GNQ",
    "Guinee Eq.": "GNQ",
}

DEFAULTED = "Defaut"
NEW_CLIENT = "Nouveau Client"


def make_readable(raw: DataFrame) -> DataFrame:
    """Parse a raw table's date columns and normalize its categories without dropping any rows."""
    date_cols = [name for name in DATE_COLUMNS.values() if name in raw.columns]
    return normalize_labels(parse_dates(raw, *date_cols), STANDARD_NORMALIZERS)
