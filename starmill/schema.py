"""Column names, types and the star's dimension specs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Landing / bronze columns in table order.
LANDING_COLUMNS = [
    "Branch_ID", "Dealer_ID", "Model_ID", "Revenue", "Units_Sold",
    "Date_ID", "Day", "Month", "Year", "BranchName", "DealerName",
]

# Columns of the incoming CSV files in their standard order: the landing
# columns followed by the brand's full name.
FILE_COLUMNS = LANDING_COLUMNS + ["Product_Name"]

LANDING_SCHEMA = T.StructType([
    T.StructField("Branch_ID", T.StringType()),
    T.StructField("Dealer_ID", T.StringType()),
    T.StructField("Model_ID", T.StringType()),
    T.StructField("Revenue", T.LongType()),
    T.StructField("Units_Sold", T.LongType()),
    T.StructField("Date_ID", T.StringType()),
    T.StructField("Day", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("BranchName", T.StringType()),
    T.StructField("DealerName", T.StringType()),
])

# Declared text lengths of the landing table: IDs varchar(200), names varchar(2000).
ID_COLUMNS = ["Branch_ID", "Dealer_ID", "Model_ID", "Date_ID"]
NAME_COLUMNS = ["BranchName", "DealerName"]
ID_LENGTH = 200
NAME_LENGTH = 2000
LONG_COLUMNS = ["Revenue", "Units_Sold"]
INT_COLUMNS = ["Day", "Month", "Year"]

SILVER_SCHEMA = T.StructType(
    LANDING_SCHEMA.fields
    + [T.StructField("model_category", T.StringType()), T.StructField("RevPerUnit", T.DoubleType())]
)

WATERMARK_SCHEMA = T.StructType([T.StructField("last_load", T.StringType())])

FACT_MEASURES = ["Revenue", "Units_Sold", "RevPerUnit"]
FACT_KEYS = ["dim_branch_key", "dim_dealer_key", "dim_model_key", "dim_date_key"]
FACT_COLUMNS = FACT_MEASURES + FACT_KEYS
FACT_SCHEMA = T.StructType(
    [T.StructField("Revenue", T.LongType()), T.StructField("Units_Sold", T.LongType()),
     T.StructField("RevPerUnit", T.DoubleType())]
    + [T.StructField(k, T.LongType()) for k in FACT_KEYS]
)


@dataclass(frozen=True)
class DimensionSpec:
    """How one type-1 dimension is built from silver rows.

    ``attribute`` is the descriptive column, or None for a key-only dimension.
    ``attribute_rule`` is ``"latest"`` when the attribute comes from the
    member's most recent row, or ``"derived"`` when it is a function of the
    business key itself (the model category).
    """

    name: str
    business_key: str
    attribute: str | None
    surrogate_key: str
    attribute_rule: str = "latest"

    @property
    def columns(self) -> list[str]:
        cols = [self.business_key]
        if self.attribute:
            cols.append(self.attribute)
        return cols + [self.surrogate_key]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, T.StringType()) for c in self.columns[:-1]]
            + [T.StructField(self.surrogate_key, T.LongType())]
        )


DIM_BRANCH = DimensionSpec("dim_branch", "Branch_ID", "BranchName", "dim_branch_key")
DIM_DEALER = DimensionSpec("dim_dealer", "Dealer_ID", "DealerName", "dim_dealer_key")
DIM_MODEL = DimensionSpec("dim_model", "Model_ID", "model_category", "dim_model_key", "derived")
DIM_DATE = DimensionSpec("dim_date", "Date_ID", None, "dim_date_key")

DIMENSIONS = [DIM_BRANCH, DIM_DEALER, DIM_MODEL, DIM_DATE]
