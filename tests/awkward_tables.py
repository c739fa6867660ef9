"""Small synthetic edge-case tables with ties, missing values, duplicates and malformed text."""

from pathlib import Path

import numpy as np

from tallyfold.sources import schemas
from tests.support import NAN, write_input_table

NUM_FEATURES = 12
WIDE_TRAIN = schemas.with_features(schemas.WIDE_TRAIN, NUM_FEATURES)
WIDE_TEST = schemas.with_features(schemas.WIDE_TEST, NUM_FEATURES)

LONG_DESCRIPTION = " ".join(f"note{i % 700}" for i in range(4000)) + " LAST" * 9


def make_invoice_line(
    line_no,
    invoice="A",
    description="CUP",
    quantity=1,
    date="01/12/2010 08:26",
    price=1.0,
    customer=1,
    country="Aland",
    stock_code="S",
):
    """Build an invoice line with valid defaults for any unspecified fields."""
    return (
        line_no,
        invoice,
        stock_code,
        description,
        quantity,
        date,
        price,
        customer,
        country,
    )


def make_resent_line(export_no, *args, **overrides):
    """Build a version of an invoice line re-sent in a later export."""
    line_no, *fields = make_invoice_line(*args, **overrides)
    return line_no, export_no, *fields


INVOICE_LINES = [
    make_invoice_line(-5, "A", "z a a z", 4, price=2.5),
    make_invoice_line(2, "A", "a\u00a0z\tOF\u3000of  And\n", -4, price=2.5),
    make_invoice_line(3, "A", "late", date="01/07/2011 10:00", customer=2),
    make_invoice_line(4, "B", customer=None, date="01/01/2010 00:00"),
    make_invoice_line(
        5, "B", " ", date="31/05/2011 23:59", customer=3, country="aland "
    ),
    make_invoice_line(
        6, "B", "", date="31/05/2011 23:59", customer=3, country="aland "
    ),
    make_invoice_line(
        7, "C", "of AND of", date="99/06/2011 10:00", customer=4, price=150.0
    ),
    make_invoice_line(
        8, "c", "of of of MUG", date="01/01/2010 10:00", customer=5, price=151.0
    ),
    make_invoice_line(
        9,
        "D",
        "MUG",
        date="31/12/2011 10:00",
        customer=5,
        price=-3.0,
        country="\U0001f33f",
    ),
    make_invoice_line(
        10,
        "E",
        'a "b", c\\\r\nd\r',
        date="01/13/2010 10:00",
        customer=6,
        country="\uff21",
    ),
    make_invoice_line(
        11, "F", "caf\u00e9 cafe\u0301", date="tbc", customer=7, price=0.0, country=""
    ),
    make_invoice_line(12, "G", "#x", date="01/12/2010\n 10:00", customer=8, price=3.0),
    make_invoice_line(
        13,
        "",
        LONG_DESCRIPTION,
        date="2011-07-05",
        customer=-9,
        quantity=-(2**63),
        price=1e-20,
    ),
    make_invoice_line(14, "H", date="01/12/2009 10:00", customer=10),
    make_invoice_line(15, "I", date="01/01/2012 10:00", customer=1),
    make_invoice_line(16, None),
    make_invoice_line(17, "J", None),
    make_invoice_line(18, "J", quantity=None, date=None),
    make_invoice_line(19, "K", price=NAN, customer=None),
    make_invoice_line(20, "K", price=None, country=None),
    make_invoice_line(21, "L", stock_code=None, date=None, customer=None),
    *[
        make_invoice_line(2**40 + n * 2**17, f"M{n % 7}", f"JUG w{n % 5}", customer=11)
        for n in range(40)
    ],
]

RESENT_LINES = [
    make_resent_line(2, 3, "A", "moved", country="Borduria"),
    make_resent_line(1, 3, "A", "older", price=1e15),
    make_resent_line(2, 3, "A", "moved", country="Borduria"),
    make_resent_line(1, 9, "D", customer=None),
    make_resent_line(3, 19, "K", price=NAN),
    make_resent_line(1, 17, "J", "repaired", date="01/03/2011 10:00"),
    make_resent_line(4, 1000, "NEW"),
]

RETAIL_CSV_HEADER = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
)
# Deliberately corrupted records.
RETAIL_CSV_FILES = {
    "a.csv": [
        "\ufeff" + RETAIL_CSV_HEADER,
        '1,S,"CUP, 9"" TALL",2,01/12/2010 08:26,2.5,17850.0,"Aland"',
        '1,S,"CUP, 9"" TALL",2,01/12/2010 08:26,2.5,17850.0,"Aland"',
        '2,S, back\\slash ,-3,01/07/2011 08:26,-0.5,-7,""',
        '3,S,"' + 'say ""hi"", ' * 3000 + '",007,01/07/2011 08:26,4,9,Aland',
        "4,S,CUP,999999999999999999,01/01/2010 08:26,0,999999999999999999.0,Aland",
        ",,,,,,,",
    ],
    "b.csv": [
        RETAIL_CSV_HEADER,
        "",
        RETAIL_CSV_HEADER,
        '5,S,"CUT OFF, MID',
        '5,S,9" CUP,1,d,1,1,c',
        '5,S,"CUP"x,1,d,1,1,c',
        "5,S,CUP, TALL,1,d,1,1,c",
        "5,S,CUP,1.0,d,1,1,c",
        "5,S,CUP, 1,d,1,1,c",
        '5,S,CUP,1,d,"1,5",1,c',
        "5,S,CUP,1,d,1.,1,c",
        "5,S,CUP,1,d,1e3,1,c",
        "5,S,CUP,1,d,1,1.00,c",
        "5,S,CUP,\u0663,d,1,1,c",
        "5,S,CUP,1234567890123456789,d,1,1,c",
    ],
    "only_header.csv": [RETAIL_CSV_HEADER.replace("Price", "")],
    "all_broken.csv": ["Invoice;StockCode", "1;2"],
}

PASSENGER_CSV_FILES = {
    "a.csv": [
        "survived,sex,age,n_siblings_spouses,parch,fare,Class,deck,embark_town,alone",
        '1,female,40.0,0,0,14.5,Second,Main,"St. Orrin, Quay",y',
        "0,male,0.3,1,0,0,Third,,Gullhaven,n,extra,fields",
        "2,Male,81,0,0,512.25,First,Aft, padded ,y",
        "1,,22,0,0,7,Staff,Aft,Gullhaven,y",
        "1,female,,0,0,7,First,Aft,Gullhaven,y",
        "1,female,NaN,0,0,7,First,Aft,Gullhaven,y",
        '0,male,22.0,0,2,26.375,Second,Aft,"St. Orrin, Q',
        "0,male,22.0",
        "",
    ],
    "only_header.csv": ["anything"],
}

TRAIN_PASSENGERS = [
    (7, 1, "female", 30.0, 0, 0, 80.0, "First", "Main", "\u00cele", "y"),
    (3, 0, "male", 20.0, 1, 0, 7.0, "Third", None, "", "n"),
    (5, 0, "male", 20.0, 1, 0, 7.0, "Third", None, "", "n"),
    (9, None, "Male", NAN, None, 2, 0.0, "Third", "Aft", "\U0001f33f", "n"),
    (11, 2, None, 50.0, 0, 0, None, "Second", "Aft", "\uff21", "y"),
    (12, 1, "female ", 4.0, 2, 1, 20.0, "Second", "Sun", "Z", "n"),
]
EVAL_PASSENGERS = [
    (3, 1, "female", 31.0, 0, 0, 70.0, "First", "Main", "Z", "y"),
    (4, 1, "female", 31.0, 0, 0, 70.0, "First", "Main", "Z", "y"),
    (5, 0, "other", 40.0, 9, 0, 1e6, None, None, "A", None),
    (6, -1, "male", NAN, 1, None, 8.0, "Third", "Hold", "", "n"),
]

HOLDOUT_KEYS = [
    *[(row_id, row_id % 3 + 1) for row_id in range(-3, 30)],
    *[
        (4, 3),
        (4, 1),
        (5, 3),
        (5, 3),
        (999, 1),
        (None, 2),
        (31, None),
        (32, 4),
        (33, 0),
    ],
]


def records(files):
    """Convert a mapping of file names to lines into raw records."""
    numbered = [
        (name, record_no, text)
        for name, lines in files.items()
        for record_no, text in enumerate(lines)
    ]
    return [(record_id, *record) for record_id, record in enumerate(numbered, start=1)]


def make_wide_rows():
    """Build labelled rows with constant and duplicate features, nulls, NaNs and a duplicate row."""
    values = np.random.default_rng(1).normal(size=(40, NUM_FEATURES)).round(1)
    values[:, 3], values[:, 11], values[9] = 0.1, values[:, 0], values[8]
    values[10, 0] = 0.5
    rows = [
        [n - 3, float(row[0] + row[1] > 0), *row.tolist()]
        for n, row in enumerate(values)
    ]
    rows[1][1], rows[2][1], rows[3][1], rows[4][4], rows[5][12] = (
        None,
        NAN,
        2.0,
        None,
        NAN,
    )
    return rows


def saved_models():
    """Build a model per family and fold, with a tree threshold equal to one row's feature value."""
    rng, rows = np.random.default_rng(2), []
    leaves = [(-1, 0.0, -1, -1, 1), (-1, 0.0, -1, -1, 0), (-1, 0.0, -1, -1, 1)]
    for fold in (1, 2, 3):
        for family in ("logistic", "svm_linear", "svm_poly", "lasso", "bayes"):
            weights = rng.normal(size=NUM_FEATURES).tolist()
            rows.append((f"{family}_fold_{fold}", family, fold, 0.2, weights, []))
        nodes = (
            leaves[:1]
            if fold == 3
            else [(0, 0.5, 1, 2, 1), (fold, 0.0, 3, 4, 0), *leaves]
        )
        rows.append(
            (f"decision_tree_fold_{fold}", "decision_tree", fold, 0.0, [], nodes)
        )
    return rows


def saved_networks():
    """Build the five network variants; ``l1`` encodes ``sex`` differently from the others."""
    rng, rows = np.random.default_rng(3), []
    for variant in ("plain", "l1", "l2", "max_norm", "max_norm_l2"):
        sexes = ["male", "female"] if variant == "l1" else ["female", "male"]
        categories = (sexes, ["First", "Third"], [], ["", "Z"], ["n", "y"])
        layers = [
            ((rng.normal(size=(units, input_dim)) * scale).tolist(), [0.1] * units)
            for units, input_dim, scale in ((10, 9, 0.02), (10, 10, 0.7), (1, 10, 0.2))
        ]
        rows.append((variant, categories, layers))
    return rows


def write_all_tables(folder: Path, *, models_only: bool = False) -> str:
    """Write all tables to ``folder``; with ``models_only``, the data tables are empty."""
    data_tables = [
        (schemas.RETAIL_LINES, INVOICE_LINES[::-1]),
        (schemas.RETAIL_RESENDS, RESENT_LINES),
        (schemas.RETAIL_CSV, records(RETAIL_CSV_FILES)[::-1]),
        (
            schemas.LABELLED_INVOICES,
            [(1, 5.0, 1, 7, 1), (2, NAN, 1, 7, 0), (3, 9.0, 2, 7, 0)],
        ),
        (schemas.PASSENGER_CSV, records(PASSENGER_CSV_FILES)),
        (schemas.PASSENGERS_TRAIN, TRAIN_PASSENGERS),
        (schemas.PASSENGERS_EVAL, EVAL_PASSENGERS),
        (schemas.HOLDOUT_KEYS, HOLDOUT_KEYS),
        (WIDE_TRAIN, make_wide_rows()),
        (WIDE_TEST, [[row[0], *row[2:]] for row in make_wide_rows()]),
    ]
    for table, rows in data_tables:
        write_input_table(folder, table, [] if models_only else rows)
    write_input_table(folder, schemas.SAVED_MODELS, saved_models())
    return write_input_table(folder, schemas.SAVED_NETWORKS, saved_networks())
