"""Column names, feature lists and business constants shared by every module."""

from __future__ import annotations

# Raw export header (CSV spelling) -> typed account column (snake_case).
RAW_TO_SNAKE = {
    "customerID": "customer_id",
    "gender": "gender",
    "SeniorCitizen": "senior_citizen",
    "Partner": "partner",
    "Dependents": "dependents",
    "tenure": "tenure",
    "PhoneService": "phone_service",
    "MultipleLines": "multiple_lines",
    "InternetService": "internet_service",
    "OnlineSecurity": "online_security",
    "OnlineBackup": "online_backup",
    "DeviceProtection": "device_protection",
    "TechSupport": "tech_support",
    "StreamingTV": "streaming_tv",
    "StreamingMovies": "streaming_movies",
    "Contract": "contract",
    "PaperlessBilling": "paperless_billing",
    "PaymentMethod": "payment_method",
    "MonthlyCharges": "monthly_charges",
    "TotalCharges": "total_charges",
    "Churn": "churn",
}
RAW_COLUMNS = list(RAW_TO_SNAKE)

# The six internet add-on services.
ADDON_COLUMNS = [
    "online_security", "online_backup", "device_protection",
    "tech_support", "streaming_tv", "streaming_movies",
]

# Yes/No service and billing columns whose spellings cleaning normalises
# (the label is normalised the same way).
FLAG_COLUMNS = [
    "partner", "dependents", "phone_service", "multiple_lines",
    *ADDON_COLUMNS, "paperless_billing",
]

NUMERIC_FEATURES = ["tenure", "monthly_charges", "total_charges"]

# Categorical model inputs in table order; senior_citizen is encoded as text.
CATEGORICAL_FEATURES = [
    "gender", "senior_citizen", "partner", "dependents", "phone_service",
    "multiple_lines", "internet_service", *ADDON_COLUMNS, "contract",
    "paperless_billing", "payment_method",
]

ACCOUNT_COLUMNS = [
    "customer_id", "gender", "senior_citizen", "partner", "dependents", "tenure",
    "phone_service", "multiple_lines", "internet_service", *ADDON_COLUMNS,
    "contract", "paperless_billing", "payment_method", "monthly_charges",
    "total_charges", "churn", "created_at",
]

ACCOUNT_DDL = (
    "customer_id string, gender string, senior_citizen int, partner string, "
    "dependents string, tenure int, phone_service string, multiple_lines string, "
    "internet_service string, online_security string, online_backup string, "
    "device_protection string, tech_support string, streaming_tv string, "
    "streaming_movies string, contract string, paperless_billing string, "
    "payment_method string, monthly_charges decimal(8,2), total_charges decimal(10,2), "
    "churn string, created_at timestamp_ntz"
)

PREDICTION_LOG_DDL = (
    "prediction_id bigint, customer_id string, prediction_label string, "
    "probability decimal(5,4), risk_level string, predicted_at timestamp_ntz"
)

# Character limits of the account and prediction tables.
COLUMN_WIDTHS = {
    "customer_id": 20,
    "gender": 10,
    "partner": 5,
    "dependents": 5,
    "phone_service": 5,
    "paperless_billing": 5,
    "churn": 5,
    "multiple_lines": 25,
    "online_security": 25,
    "online_backup": 25,
    "device_protection": 25,
    "tech_support": 25,
    "streaming_tv": 25,
    "streaming_movies": 25,
    "internet_service": 20,
    "contract": 20,
    "payment_method": 35,
    "prediction_label": 10,
    "risk_level": 20,
}

# Risk bands: lower probability bounds, highest first.  The top band is called
# "Very High" in scoring and "Critical" in the revenue reports.
BAND_EDGES = [(0.8, None), (0.6, "High"), (0.4, "Medium"), (0.2, "Low")]
TOP_BAND = "Very High"
TOP_BAND_REVENUE = "Critical"
LOWEST_BAND = "Very Low"
CHURN_THRESHOLD = 0.5
RETENTION_COST_RATE = 0.25

CHURN_LIKELY = "Churn likely"
CHURN_UNLIKELY = "Churn unlikely"

# Defaults a scoring request takes for absent fields (CSV spelling).
REQUEST_DEFAULTS = {
    "gender": "Male",
    "SeniorCitizen": 0,
    "Partner": "No",
    "Dependents": "No",
    "tenure": 12,
    "PhoneService": "Yes",
    "MultipleLines": "No",
    "InternetService": "Fiber optic",
    "OnlineSecurity": "No",
    "OnlineBackup": "No",
    "DeviceProtection": "No",
    "TechSupport": "No",
    "StreamingTV": "No",
    "StreamingMovies": "No",
    "Contract": "Month-to-month",
    "PaperlessBilling": "Yes",
    "PaymentMethod": "Electronic check",
    "MonthlyCharges": 70.0,
    "TotalCharges": 840.0,
}

DEFAULT_SEED = 42
