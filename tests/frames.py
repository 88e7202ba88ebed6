"""Small event and customer frames built inside tests."""

from tidemark.schemas import CUSTOMER_SCHEMA, EVENT_SCHEMA, LANDED_EVENT_SCHEMA

# A small made-up order log: w-71 ships after its amount is edited, w-72 has
# one event, w-73, w-74 and w-76 have no valid event, and w-75 is cancelled a
# day later, which moves it to another date.
SAMPLE_EVENTS = [
    ("w-71", "shop-ash", "2031-07-03T06:20:00Z", "CREATED", 44.25),
    ("w-71", "shop-ash", "2031-07-03T19:05:00Z", "SHIPPED", 47.75),
    ("w-72", "shop-oak", "2031-07-04T07:00:00Z", "SHIPPED", 310.40),
    ("w-73", "shop-ash", "2031-07-05T09:00:00Z", "CREATED", None),
    ("w-74", "shop-elm", "2031-07-06T22:10:00Z", "CREATED", -3.50),
    ("w-74", "shop-elm", "2031-07-07T01:10:00Z", "SHIPPED", 0.0),
    ("w-76", "shop-fir", "next Tuesday", "SHIPPED", 12.00),
    ("w-75", "shop-fir", "2031-07-08T13:00:00Z", "CREATED", 18.60),
    ("w-75", "shop-fir", "2031-07-09T08:45:00Z", "CANCELLED", 18.60),
]
SAMPLE_CUSTOMERS = [
    ("shop-ash", "Ashgrove Tools", "Retail"),
    ("shop-elm", "Elmfield Mills", "Retail"),
    ("shop-fir", "Firth and Daughters", "Public Sector"),
    ("shop-oak", "Oakline", "Wholesale"),
]

# Made-up edge cases: ties, out-of-order arrival, offsets, unknown customers
# and every kind of invalid amount, key and timestamp.
EDGE_EVENTS = [
    ("e-1", "k-1", "2030-03-01T08:00:00Z", "SHIPPED", 40.00),
    ("e-1", "k-1", "2030-03-02T08:00:00Z", "CANCELLED", 0.0),
    ("e-2", "k-1", "2030-03-03T08:00:00Z", "CANCELLED", 70.00),
    ("e-2", "k-1", "2030-03-01T08:00:00Z", "SHIPPED", 70.00),
    ("e-3", "k-2", "2030-03-01T09:00:00Z", "CREATED", 15.00),
    ("e-3", "k-2", "2030-03-01T09:00:00Z", "SHIPPED", 15.00),
    ("e-3", "k-2", "2030-03-01T09:00:00Z", "SHIPPED", 15.00),
    ("e-4", "k-2", "2030-03-02T01:00:00Z", "CREATED", 25.00),
    ("e-4", "k-2", "2030-03-01T23:30:00-05:00", "SHIPPED", 25.00),
    ("e-5", "k-9", "2030-03-04T10:00:00Z", "SHIPPED", 0.01),
    ("e-6", "k-1", "2030-03-04T10:00:00Z", "SHIPPED", None),
    ("e-7", "k-1", "2030-03-04T10:00:00Z", "SHIPPED", float("nan")),
    ("e-8", "k-1", "2030-03-04T10:00:00Z", "SHIPPED", float("inf")),
    ("e-9", "k-1", None, "SHIPPED", 5.00),
    (None, "k-1", "2030-03-04T10:00:00Z", "SHIPPED", 5.00),
    ("e-10", "k-1", "2030-02-30T10:00:00Z", "SHIPPED", 5.00),
    ("e-11", "k-1", "31/01/2030 10:15", "SHIPPED", 5.00),
    ("e-12", "k-1", "2030-03-04T10:00:00Z\n", "SHIPPED", 5.00),
]
# k-2 is duplicated on purpose: the greatest (name, segment) must win.
EDGE_CUSTOMERS = [
    ("k-1", "Alder", "SMB"),
    ("k-2", "Birch", "SMB"),
    ("k-2", "Cedar", "Enterprise"),
]


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def landed(spark, rows):
    return spark.createDataFrame(rows, LANDED_EVENT_SCHEMA)


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)
