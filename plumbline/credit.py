"""Configuration for the credit-default deployment monitored by the bundled reports, jobs and streams."""

from plumbline.spec import Feature, ModelSpec

# The six features of the credit-default model, with the ranges that the scoring service accepts.
CREDIT = ModelSpec(
    features=(
        Feature("age", whole=True, minimum=18, maximum=100),
        Feature("limit_bal", minimum=0, exclusive_minimum=True),
        Feature("pay_delay", whole=True, minimum=-2, maximum=10),
        Feature("bill_amt", minimum=0),
        Feature("pay_amt", minimum=0),
        Feature("education", whole=True, categorical=True, minimum=1, maximum=4),
    ),
    label="defaulted",
)

# Versions in the model registry.
LIVE_MODEL = "lr-v1"
TRIAL_MODEL = "lr-v2"
CANDIDATE_MODEL = "lr-v3"

# The ROC-AUC that a model must reach on labelled history before it is released.
RELEASE_AUC = 0.80

# Low-cardinality integer features that can be tested as categorical.
CATEGORICAL_FEATURES = ("education", "pay_delay")

# Features with a dedicated drift report.
TARGETED_FEATURES = ("pay_delay", "bill_amt", "age")

# The features of the second model, which reads the credit bureau's wide table.
BUREAU_ATTRIBUTES = tuple(f"attr_{number:02d}" for number in range(1, 51))
