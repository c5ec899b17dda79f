"""Fixed code lists and labels used across the jobs."""

from __future__ import annotations

# The four Nordic countries every staging model keeps.
NORDIC = ("SE", "NO", "DK", "FI")

# Country names used by the marts (other codes get no name).
COUNTRY_NAMES = {"SE": "Sweden", "NO": "Norway", "DK": "Denmark", "FI": "Finland"}

# Country names for the survey mart, which covers only Sweden and Norway.
SURVEY_COUNTRY_NAMES = {"SE": "Sweden", "NO": "Norway"}

# First year kept by the marts and by the Norwegian survey staging.
FIRST_YEAR = 2014

# Search keyword labels: exact, case-sensitive keyword -> product category.
PRODUCT_CATEGORY = {
    "snus": "Snus",
    "nuuska": "Snus",
    "nikotinpåsar": "Nicotine Pouches",
    "nikotinposer": "Nicotine Pouches",
    "nikotiinipussit": "Nicotine Pouches",
    "ZYN": "Nicotine Pouches",
}
BRAND_KEYWORD = "ZYN"
BRAND_SEARCH = "ZYN Brand"
CATEGORY_SEARCH = "Category Search"

# Survey product for each search product category.
CATEGORY_PRODUCT = {"Snus": "snus", "Nicotine Pouches": "nicotine_pouch"}

# Swedish public-health survey cube: dimension names and code maps.
FHM_PRODUCT_DIM = "Användning av tobaks- och nikotinprodukter"
FHM_ESTIMATE_DIM = "Andel och konfidensintervall"
FHM_AGE_DIM = "Ålder"
FHM_SEX_DIM = "Kön"
FHM_YEAR_DIM = "År"
FHM_ESTIMATE_SHARE = "01"
FHM_PRODUCTS = {"09": "snus", "22": "nicotine_pouch"}
FHM_AGES = {"31": "16-29", "32": "30-44", "33": "45-64", "34": "65-84"}
FHM_SEXES = {"01": "female", "02": "male"}

# Norwegian survey cube (table 07692) dimension names.
SSB_SURVEY_DIMS = ("Kjonn", "Alder", "ContentsCode", "Tid")
SSB_MALE_CODE = "1"

# Bulk retail series filter.
RETAIL_SERIES = {"nace_r2": "G47", "indic_bt": "VOL_SLS", "s_adj": "NSA", "unit": "I15"}

# Payload-based consumer confidence filter.
CONFIDENCE_INDICATOR = "BS-CSMCI"
CONFIDENCE_ADJUSTMENT = "SA"

# Individuals buying online filter.
BUYING_ONLINE_SERIES = {"indic_is": "I_BLT12", "ind_type": "IND_TOTAL", "unit": "PC_IND"}
BUYING_ONLINE_DATASETS = ("isoc_ec_ibuy", "isoc_ec_ib20")

# OECD Norwegian consumer-confidence series and period window.
OECD_LOCATION = "NOR"
OECD_SUBJECT = "CSCICP03"
OECD_FIRST_PERIOD = "2014-01"
OECD_LAST_PERIOD = "2025-12"

# Finnish retail code preferred for the industry variable.
STATFIN_PREFERRED_INDUSTRY = "G47"
