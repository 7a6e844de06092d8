"""Audience analytics: shopper visits, identity resolution and unique user counts."""
