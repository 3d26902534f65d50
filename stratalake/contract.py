"""Fixed values the pipelines share: the raw record contract and the plan rules."""

from __future__ import annotations

# The 16 keys every brewery record must carry, in the API's field order.
CONTRACT_FIELDS = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3",
    "city", "state_province", "postal_code", "country", "longitude",
    "latitude", "phone", "website_url", "state", "street",
)

# Contract keys whose value may not be JSON null.
REQUIRED_FIELDS = (
    "id", "name", "brewery_type", "city", "state_province", "postal_code",
    "country", "state",
)

# Text columns that silver normalizes (ASCII letters, digits, spaces; lower case).
NORMALIZED_FIELDS = (
    "address_1", "address_2", "address_3", "city", "country", "state", "street",
)

# Silver column order: the contract without state_province, then the run time.
SILVER_FIELDS = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3",
    "city", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
)

GOLD_KEYS = ("brewery_type", "country", "state", "city")

PAGE_SIZE = 100          # records per API page
FILE_RECORDS = 1000      # records per landed bronze file

# Monthly price per subscription plan, matched case-sensitively; anything else costs 0.00.
PLAN_PRICES = {
    "Basic": "6.00", "Bronze": "8.00", "Business": "10.00", "Diamond": "14.00",
    "Essential": "9.00", "Gold": "25.00", "Platinum": "9.00", "Premium": "13.00",
    "Professional": "17.00", "Silver": "11.00", "Standard": "13.00",
    "Starter": "5.00", "Student": "2.00",
}

# Plan importance tiers.  "Professianl" (sic) is the spelling the rule has always
# matched, so the correctly spelt "Professional" plan falls through to Low.
HIGH_IMPORTANCE_PLANS = ("Business", "Diamond", "Gold", "Platinum", "Premium")
NORMAL_IMPORTANCE_PLANS = ("Bronze", "Essential", "Professianl", "Silver", "Standard")
