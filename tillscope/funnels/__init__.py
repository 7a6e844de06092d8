"""Conversion funnel analysis from product view to purchase, including the dealer step."""
