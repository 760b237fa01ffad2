"""Payment dataset schema: column names and declared types of the four exported files.

A *split* is ``train`` (labelled) or ``test`` (unlabelled). A *kind* is ``transaction`` (one row
per payment) or ``identity`` (device and network attributes for about a quarter of the payments).
"""

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

TRANSACTION = "transaction"
IDENTITY = "identity"
KINDS = (TRANSACTION, IDENTITY)

KEY = "TransactionID"
LABEL = "isFraud"
OFFSET = "TransactionDT"
AMOUNT = "TransactionAmt"
PRODUCT = "ProductCD"
CARD = "card1"
REGION = "addr1"
DEVICE_CLASS = "DeviceType"
DEVICE_MODEL = "DeviceInfo"

SPLIT = "dataset_split"
KIND = "source_kind"
MATCHED = "has_identity"

# Transaction IDs are scoped to their split, so the key is composite.
PAYMENT_KEY = (SPLIT, KEY)

# Transactions per split in the full export, and exclusive bounds on its identity coverage.
FULL_EXPORT_ROWS = {TRAIN: 590_540, TEST: 506_691}
COVERAGE_BOUNDS = (0.2, 0.3)


def _column_family_types(
    pattern: str, size: int, default_type: str, **overrides: str
) -> dict[str, str]:
    """Map a numbered column family to types; overrides are number ranges like ``"3, 8-10"``."""
    types = dict.fromkeys(range(1, size + 1), default_type)
    for type_name, spans in overrides.items():
        for span in spans.split(","):
            first, _, last = span.partition("-")
            types.update(
                dict.fromkeys(range(int(first), int(last or first) + 1), type_name)
            )
    return {pattern.format(number): type_name for number, type_name in types.items()}


MATCH_FLAG_TYPES = _column_family_types("M{}", 9, "BOOLEAN", VARCHAR="4")

V_FEATURE_TYPES = _column_family_types(
    "V{}",
    339,
    "UTINYINT",
    SMALLINT="95-97, 101-103, 143, 145, 150, 167-168, 177-179, 217-219, 221-222, 226-227, "
    "229-234, 245, 258-259, 279-280, 291-295, 322-324",
    DOUBLE="126-137, 159-166, 202-216, 263-278, 306-321, 331-339",
)

# Declared types, in file order.
TRANSACTION_TYPES = {
    KEY: "BIGINT",
    LABEL: "UTINYINT",
    OFFSET: "INTEGER",
    AMOUNT: "DOUBLE",
    PRODUCT: "VARCHAR",
    **_column_family_types("card{}", 6, "SMALLINT", UTINYINT="3, 5", VARCHAR="4, 6"),
    **_column_family_types("addr{}", 2, "SMALLINT", UTINYINT="2"),
    **_column_family_types("dist{}", 2, "SMALLINT"),
    "P_emaildomain": "VARCHAR",
    "R_emaildomain": "VARCHAR",
    **_column_family_types("C{}", 14, "SMALLINT", UTINYINT="3"),
    **_column_family_types("D{}", 15, "SMALLINT", DOUBLE="8-9"),
    **MATCH_FLAG_TYPES,
    **V_FEATURE_TYPES,
}

NUMBERED_IDENTITY_TYPES = _column_family_types(
    "id_{:02d}",
    38,
    "VARCHAR",
    UTINYINT="13, 17-18, 22, 24, 26, 32",
    SMALLINT="1, 3-10, 14, 19-21, 25",
    INTEGER="2",
    DOUBLE="11",
    BOOLEAN="35-38",
)

IDENTITY_TYPES = {
    KEY: "BIGINT",
    **NUMBERED_IDENTITY_TYPES,
    DEVICE_CLASS: "VARCHAR",
    DEVICE_MODEL: "VARCHAR",
}

IDENTITY_ATTRIBUTES = tuple(name for name in IDENTITY_TYPES if name != KEY)


def declared_types(split: str, kind: str) -> dict[str, str]:
    """Return one file's column names and types; only training transactions include the label."""
    types = TRANSACTION_TYPES if kind == TRANSACTION else IDENTITY_TYPES
    return {name: types[name] for name in types if name != LABEL or split == TRAIN}


def table_name(split: str, kind: str) -> str:
    """Return the table name for a split and kind."""
    return f"{split}_{kind}"


def file_name(split: str, kind: str) -> str:
    """Return the CSV file name for a split and kind."""
    return f"{table_name(split, kind)}.csv"
