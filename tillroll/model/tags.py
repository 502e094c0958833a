"""Governance tags and their allowed values."""

from __future__ import annotations

PII = "PII"
DATA_DOMAIN = "DATA_DOMAIN"
DATA_CLASSIFICATION = "DATA_CLASSIFICATION"
COST_CENTER = "COST_CENTER"

# The values each tag accepts; None means free text.
ALLOWED_VALUES = {
    PII: ("NAME", "EMAIL", "PHONE_NUMBER", "BIRTHDAY"),
    DATA_DOMAIN: ("Sales", "Customer", "Product"),
    DATA_CLASSIFICATION: ("Public", "Internal", "Restricted"),
    COST_CENTER: None,
}

DEFAULT_COST_CENTER = "FOOD_TRUCKS"

SALES_TAGS = {DATA_DOMAIN: "Sales", DATA_CLASSIFICATION: "Internal"}
PRODUCT_TAGS = {DATA_DOMAIN: "Product", DATA_CLASSIFICATION: "Internal"}
CUSTOMER_TAGS = {DATA_DOMAIN: "Customer", DATA_CLASSIFICATION: "Restricted"}


def validate_tag(name: str, value: str) -> None:
    """Raise ValueError if the tag is unknown or the value is not allowed for it."""
    if name not in ALLOWED_VALUES:
        raise ValueError(
            f"unknown tag {name!r}; known tags are {sorted(ALLOWED_VALUES)}"
        )
    allowed = ALLOWED_VALUES[name]
    if allowed is not None and value not in allowed:
        raise ValueError(
            f"tag {name} cannot be {value!r}; allowed values are {list(allowed)}"
        )
