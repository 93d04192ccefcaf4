"""Column specification of the churn data model.

RAW holds one typed row per ingested customer snapshot.  The names, order,
types and text limits below are the store's schema; the display names are
the keys of the JSON events on the topic and the headers of the customer
extract.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 customer attributes in RAW order: (RAW name, display name, Spark type, max text length).
ATTRIBUTES: list[tuple[str, str, str, int | None]] = [
    ("gender", "Gender", "string", 10),
    ("age", "Age", "int", None),
    ("married", "Married", "string", 5),
    ("number_of_dependents", "Number of Dependents", "int", None),
    ("number_of_referrals", "Number of Referrals", "int", None),
    ("tenure_in_months", "Tenure in Months", "int", None),
    ("offer", "Offer", "string", 50),
    ("phone_service", "Phone Service", "string", 5),
    ("avg_monthly_long_distance_charges", "Avg Monthly Long Distance Charges", "decimal(10,2)", None),
    ("multiple_lines", "Multiple Lines", "string", 5),
    ("internet_service", "Internet Service", "string", 5),
    ("internet_type", "Internet Type", "string", 50),
    ("avg_monthly_gb_download", "Avg Monthly GB Download", "decimal(10,2)", None),
    ("online_security", "Online Security", "string", 5),
    ("online_backup", "Online Backup", "string", 5),
    ("device_protection_plan", "Device Protection Plan", "string", 5),
    ("premium_tech_support", "Premium Tech Support", "string", 5),
    ("streaming_tv", "Streaming TV", "string", 5),
    ("streaming_movies", "Streaming Movies", "string", 5),
    ("streaming_music", "Streaming Music", "string", 5),
    ("unlimited_data", "Unlimited Data", "string", 5),
    ("contract", "Contract", "string", 50),
    ("paperless_billing", "Paperless Billing", "string", 5),
    ("payment_method", "Payment Method", "string", 50),
    ("monthly_charge", "Monthly Charge", "decimal(10,2)", None),
    ("total_charges", "Total Charges", "decimal(10,2)", None),
    ("total_refunds", "Total Refunds", "decimal(10,2)", None),
    ("total_extra_data_charges", "Total Extra Data Charges", "int", None),
    ("total_long_distance_charges", "Total Long Distance Charges", "decimal(10,2)", None),
    ("total_revenue", "Total Revenue", "decimal(10,2)", None),
    ("customer_status", "Customer Status", "string", 50),
]

ATTRIBUTE_NAMES = [a[0] for a in ATTRIBUTES]
DISPLAY_NAMES = {a[0]: a[1] for a in ATTRIBUTES}
RAW_TYPES = {a[0]: a[2] for a in ATTRIBUTES}
TEXT_LIMITS = {a[0]: a[3] for a in ATTRIBUTES if a[3] is not None}
TIMESTAMP_KEY = "timestamp"
EVENT_TIME = "event_timestamp"
EVENT_ID = "event_id"
LABEL_SOURCE = "customer_status"

INTEGER_COLUMNS = [n for n, t in RAW_TYPES.items() if t == "int"]
AMOUNT_TYPE = "decimal(10,2)"
DECIMAL_COLUMNS = [n for n, t in RAW_TYPES.items() if t == AMOUNT_TYPE]
TEXT_COLUMNS = [n for n, t in RAW_TYPES.items() if t == "string"]

# Yes/no style attributes and the one text value that encodes as 1.
FLAG_POSITIVE = {
    "gender": "Male",
    "married": "Yes",
    "phone_service": "Yes",
    "multiple_lines": "Yes",
    "internet_service": "Yes",
    "online_security": "Yes",
    "online_backup": "Yes",
    "device_protection_plan": "Yes",
    "premium_tech_support": "Yes",
    "streaming_tv": "Yes",
    "streaming_movies": "Yes",
    "streaming_music": "Yes",
    "unlimited_data": "Yes",
    "paperless_billing": "Yes",
}
# The text value that encodes as 0 for each flag.
FLAG_NEGATIVE = {name: ("Female" if name == "gender" else "No") for name in FLAG_POSITIVE}
FLAGS = list(FLAG_POSITIVE)

CHURNED = "Churned"
STATUS_VALUES = ["Churned", "Stayed", "Joined"]

CATEGORIES = ["offer", "contract", "internet_type", "payment_method"]

# Amounts that are cleaned (NULL or negative -> 0) and log-transformed, in feature order.
AMOUNTS = [
    "monthly_charge",
    "total_charges",
    "total_refunds",
    "total_extra_data_charges",
    "total_long_distance_charges",
    "total_revenue",
    "avg_monthly_long_distance_charges",
    "avg_monthly_gb_download",
]
# Numerics imputed with their median and scaled without a log, in feature order.
PLAIN_NUMERICS = ["age", "number_of_referrals", "tenure_in_months"]
UNSCALED = "number_of_dependents"

# The 15 integer features that lead the feature vector.
LEADING_INT_FEATURES = [
    "gender",
    "married",
    "number_of_dependents",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection_plan",
    "premium_tech_support",
    "streaming_tv",
    "streaming_movies",
    "streaming_music",
    "unlimited_data",
    "paperless_billing",
]
SCALED_AMOUNT_FEATURES = [f"{a}_log_scaled" for a in AMOUNTS]
SCALED_NUMERIC_FEATURES = [f"{a}_scaled" for a in PLAIN_NUMERICS]

# Texts that customer-extract exports use for a missing value.
EXPORT_MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
]
# The narrower set the training and reporting jobs treat as missing.
TRAINING_MISSING_TOKENS = ["None", "NA", ""]

# Columns of the customer extract beyond the 31 attributes.
CUSTOMER_ID = "customer_id"
EXTRACT_EXTRA = ["customer_id", "city", "zip_code", "latitude", "longitude", "churn_category", "churn_reason"]

PREDICTION_COLUMNS = ["row_id", "churn_prediction", "churn_probability_class_0", "churn_probability_class_1"]


def spark_type(name: str) -> T.DataType:
    """Spark type for the short type names used in ATTRIBUTES."""
    if name == "int":
        return T.IntegerType()
    if name == "string":
        return T.StringType()
    if name == AMOUNT_TYPE:
        return T.DecimalType(10, 2)
    raise ValueError(name)


def raw_schema() -> T.StructType:
    """The RAW table schema: serial key, 31 attributes, event time."""
    fields = [T.StructField(EVENT_ID, T.LongType(), False)]
    for name, _, typ, _ in ATTRIBUTES:
        fields.append(T.StructField(name, spark_type(typ), True))
    fields.append(T.StructField(EVENT_TIME, T.TimestampType(), True))
    return T.StructType(fields)


def topic_schema() -> T.StructType:
    """The captured topic: one row per delivered message."""
    return T.StructType(
        [
            T.StructField("offset", T.LongType(), False),
            T.StructField("partition", T.IntegerType(), False),
            T.StructField("topic", T.StringType(), False),
            T.StructField("value", T.BinaryType(), True),
            T.StructField("published_at", T.TimestampType(), False),
        ]
    )


def indicator_name(column: str, level: str | None) -> str:
    """Feature column name for one category level: lower case, spaces and hyphens as '_'."""
    if level is None:
        return f"{column}_nan"
    return f"{column}_" + level.lower().replace(" ", "_").replace("-", "_")
