"""Column builders shared by every job.  All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python per row."""

from churnlens.functions.tiers import (
    HIGH_RISK, LOW_RISK, MEDIUM_RISK, TIERS, days_to_expiry, risk_tier, tier_predicate)
from churnlens.functions.text import (
    is_blank, leading_integer, recommendation_text, strip_spaces, starts_with_integer)
from churnlens.functions.cells import decode_cell, encode_cell, is_padded
from churnlens.functions.messages import encode_message, json_string, with_decoded_message

__all__ = [
    "HIGH_RISK", "LOW_RISK", "MEDIUM_RISK", "TIERS", "days_to_expiry", "risk_tier", "tier_predicate",
    "is_blank", "leading_integer", "recommendation_text", "strip_spaces", "starts_with_integer",
    "decode_cell", "encode_cell", "is_padded", "encode_message", "json_string", "with_decoded_message",
]
