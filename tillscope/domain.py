"""Domain constants and planning assumptions, used by operators as overridable defaults."""

# Tracking event types.
VIEW = "view_product"
ADD = "add_to_cart"
REMOVE = "remove_from_cart"
FFL_SUBMITTED = "ffl_submitted"
PURCHASE = "purchase"

# Funnel stage flags, in stage order, mapped to their event types.
STAGE_FLAGS = {
    "viewed": VIEW,
    "added": ADD,
    "ffl_submitted": FFL_SUBMITTED,
    "purchased": PURCHASE,
}

# Experiment arms, significance level and enrolment defaults.
CONTROL = "control"
TREATMENT = "treatment"
TREATMENT_ARMS = (TREATMENT, "treatment_b")
ALPHA = 0.05
DEFAULT_EXPERIMENT = "compliance_ui_test"
DEFAULT_ASSIGNMENT_DATE = "2025-02-01"

# Product types that ship through a licensed dealer ("FFL"), and the related order statuses.
REGULATED_TYPES = ("handgun", "rifle")
PENDING_FFL = "pending_ffl"
AT_DEALER = "at_dealer"
COMPLETED = "completed"
FINAL_STATUSES = (COMPLETED, "cancelled", "refunded")

# Marketing budget per acquisition channel, in dollars.
CHANNEL_BUDGET = {"paid_search": 2000, "organic": 500, "email": 300, "social": 800}

# Planning rates (view, add, purchase) per product type, each conditional on the previous stage,
# and the multipliers applied to them in states with extra purchase restrictions.
PLANNING_RATES = {
    "handgun": (0.70, 0.35, 0.25),
    "rifle": (0.65, 0.30, 0.22),
    "ammo": (0.80, 0.50, 0.45),
}
OTHER_PLANNING_RATES = (0.85, 0.55, 0.50)
RESTRICTED_STATES = ("CA", "WA", "NY")
RESTRICTED_FACTORS = (1.0, 0.85, 0.7)
