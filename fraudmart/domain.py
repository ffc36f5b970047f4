"""Business vocabulary of the card-fraud warehouse.

Known category spellings, the city and country list, band edges and
classifications live here so every job uses the same definitions.
"""

from __future__ import annotations

# Known spellings of the categorical columns, as the source system writes them.
TRANSACTION_TYPES = ("POS", "Online", "ATM Withdrawal", "Bank Transfer")
DEVICE_TYPES = ("Mobile", "Laptop", "Tablet")
MERCHANT_CATEGORIES = ("Clothing", "Electronics", "Groceries", "Restaurants", "Travel")
CARD_TYPES = ("Credit", "Debit", "Prepaid", "Charge")
AUTHENTICATION_METHODS = ("Biometric", "OTP", "Password", "PIN")

# The five countries and their sixteen cities, in the order the source lists them.
COUNTRY_CITIES = {
    "Australia": ("Sydney", "Melbourne"),
    "India": ("Mumbai", "Delhi", "Bangalore", "Hyderabad", "Pune"),
    "Japan": ("Tokio", "Nagoya"),
    "United Kingdom": ("London", "Birmingham"),
    "United States": ("New York", "Los Angeles", "Chicago", "Houston", "San Francisco"),
}

# Alternative city spellings and the canonical city they mean.
CITY_ALIASES = {"Tokyo": "Tokio"}

COUNTRIES = tuple(COUNTRY_CITIES)
CITIES = tuple(city for cities in COUNTRY_CITIES.values() for city in cities)
CITY_COUNTRY = {city: country for country, cities in COUNTRY_CITIES.items() for city in cities}

# Categorical columns of the raw file with their known values; matching ignores case.
KNOWN_VALUES = {
    "transaction_type": TRANSACTION_TYPES,
    "device_type": DEVICE_TYPES,
    "location": CITIES,
    "merchant_category": MERCHANT_CATEGORIES,
    "card_type": CARD_TYPES,
    "authentication_method": AUTHENTICATION_METHODS,
}

# Card age in months: below 60 New, below 120 Stable, otherwise (null too) Long term.
CARD_AGE_BANDS = ((60, "New"), (120, "Stable"))
CARD_AGE_DEFAULT = "Long term"

# Account balance: below 1,000 Low, below 5,000 Average, otherwise (null too) Above Average.
BALANCE_BANDS = ((1000, "Low"), (5000, "Average"))
BALANCE_DEFAULT = "Above Average"

# Population: lower bounds checked from the largest; 0, negative or null is Unknown.
POPULATION_BANDS = (
    (10_000_000, "Mega City"),
    (1_000_000, "Large City"),
    (100_000, "Medium City"),
    (1, "Small City"),
)
POPULATION_DEFAULT = "Unknown"

# Authentication method (title-cased) to its security class; others are Unknown.
AUTHENTICATION_CLASSES = {
    "Biometric": "Secure",
    "Otp": "Secure",
    "Password": "Insecure",
    "Pin": "Insecure",
}

# Merchant category (title-cased) to its merchant type; others are Unknown.
MERCHANT_TYPES = {
    "Groceries": "Everyday",
    "Travel": "Luxury",
    "Restaurants": "Luxury",
    "Electronics": "Consumable",
    "Clothing": "Consumable",
}

UNKNOWN = "Unknown"

# The 21 columns of a flat transaction row, in the delivered order.
TRANSACTION_COLUMNS = (
    "transaction_id",
    "user_id",
    "transaction_amount",
    "transaction_type",
    "timestamp",
    "account_balance",
    "device_type",
    "ip_address_flag",
    "location",
    "merchant_category",
    "card_type",
    "card_age",
    "authentication_method",
    "transaction_distance",
    "risk_score",
    "is_weekend",
    "fraud_label",
    "daily_transaction_count",
    "avg_transaction_amount_7d",
    "failed_transaction_count_7d",
    "previous_fraudulent_activity",
)

FLAG_COLUMNS = ("ip_address_flag", "is_weekend", "fraud_label", "previous_fraudulent_activity")
MONEY_COLUMNS = ("transaction_amount", "account_balance", "transaction_distance")

# The value columns a transaction carries in the relational store; with its id they
# make the fourteen never-null columns of a stored transaction.
TRANSACTION_VALUE_COLUMNS = (
    "transaction_amount",
    "transaction_type",
    "timestamp",
    "ip_address_flag",
    "transaction_distance",
    "risk_score",
    "is_weekend",
    "fraud_label",
    "account_balance",
    "daily_transaction_count",
    "avg_transaction_amount_7d",
    "failed_transaction_count_7d",
    "previous_fraudulent_activity",
)
