"""Each cleaning rule on small hand-built inputs, with ANSI mode on and off."""

import datetime as dt

import pytest

from refinery.plans import cleaning as C

D = dt.date


def apply(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(rule("x")).collect()]


CASES = {
    "customer_name": (C.clean_customer_name, [
        (" USB-C cable ", "Usb-c Cable"), ("o'neil", "O'neil"), ("zoë  kari", "Zoë  Kari"),
        ("ANA MARÍA X", "Ana María X"), ("\tana lu", "\tana Lu"), (None, None), ("", ""),
    ]),
    "email": (C.clean_email, [
        (" Ab.Cd1@Example.NET ", "ab.cd1@example.net"), ("a@@b", "a@@b"), ("", ""), (None, None),
        ("\tX@Y.z", "\tx@y.z"),
    ]),
    "phone": (C.clean_phone, [
        ("UNKNOWN", None), ("unknown", None), (" unknown", " unknown"), ("n/a", "n/a"),
        ("0044 12", "0044 12"), (None, None),
    ]),
    "city": (C.clean_city, [
        ("  austin", "Austin"), ("N/A", None), (" N/A ", None), ("n/a", None),
        ("\tLyon", "\tlyon"), ("NEW YORK", "New York"), (None, None),
    ]),
    "country": (C.clean_country, [
        ("u.s.a.", "USA"), ("UNITED KINGDOM", "UK"), ("in", "India"), (" peru ", "Peru"),
        ("US", "Us"), ("U.K.", "U.k."), ("Brasil", "Brasil"), ("USA", "USA"), (" India", "India"),
        ("\tusa", "\tusa"), (None, None),
    ]),
    "payment": (C.clean_payment_method, [
        ("cash ON delivery", "COD"), (" DEBIT CARD ", "Debit Card"), ("upi", "UPI"),
        (" gift Card", "gift Card"), ("PAYPAL", "PayPal"), ("", ""), (None, None),
    ]),
    "shipping_city": (C.clean_shipping_city, [
        ("bangalore ", "Bengaluru"), ("BENGALURU", "Bengaluru"), ("LIMA", "Lima"), ("N/A", "N/a"),
        ("sao paulo", "Sao Paulo"), ("São Paulo", "São Paulo"), ("", ""), (None, None),
    ]),
    "status": (C.clean_status, [
        (" RETURNED ", "returned"), ("On Hold", "on hold"), ("Canceled", "canceled"), ("", ""),
        (None, None),
    ]),
    "category": (C.clean_category, [
        ("home electronics", "Electronics"), ("kitchen books", "Home & Kitchen"),
        ("garden tools", "Garden Tools"), ("  ", ""), ("ÉLECTRONIQUE", "Électronique"),
        ("Cloth & Apparel", "Clothing"), ("toys & games", "Toys"), ("Sporting Goods", "Sports"),
        (None, None),
    ]),
    "product_name": (C.clean_product_name, [
        (" USB-C CABLE", "Usb-c Cable"), ("kids' lamp", "Kids' Lamp"), ("x" * 600, "X" + "x" * 599),
    ]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_text_rules(spark, ansi, name):
    rule, cases = CASES[name]
    assert apply(spark, rule, [c[0] for c in cases]) == [c[1] for c in cases]


def test_age(spark, ansi):
    values = ["0", "120", "-1", "-5", "121", "150", "999", " 34", "34.0", "3.7", "abc", "10000000000",
              "+7", None]
    assert apply(spark, C.clean_age, values) == [0, 120, None, None, None, None, None, 34, None, None,
                                                 None, None, 7, None]


def test_stock(spark, ansi):
    values = ["In Stock", "in stock", "3.7", "-2", " 5 ", "out of stock", "10000000000", None, "0"]
    assert apply(spark, C.clean_stock_quantity, values) == [None, None, None, 0, 5, None, None, None, 0]


def test_quantity(spark, ansi):
    values = ["2.0", "1.5", "two", " 3", "99999", "-1", "0", None]
    assert apply(spark, C.clean_quantity, values) == [None, None, None, 3, 99999, -1, 0, None]


def test_product_price(spark, ansi):
    values = ["$ 12.50", "7.25 ", "0", "-3.20", "1,200.50", "call us", "12.50USD", "NaN", "N/A",
              "n/a", "", None, "$12.5", "Infinity", "1e400", "12d"]
    got = apply(spark, C.clean_product_price, values)
    assert got == [12.5, 7.25, 0.0, -3.2, None, None, None, None, None, None, None, None, 12.5, None,
                   None, None]
    keeps = [p is not None and p > 0 for p in got]
    assert keeps[:2] == [True, True] and not any(keeps[2:12])


def test_unit_price(spark, ansi):
    values = [" 5.50 ", "0", "$5", "-20.0", "1,299.00", "N/A", "Infinity", "NaN", "", None, "12.5"]
    assert apply(spark, C.clean_unit_price, values) == [5.5, 0.0, None, None, None, None, None, None,
                                                        None, None, 12.5]


def test_signup_date(spark, ansi):
    values = ["6-FEB-2023", "2/6/2023", "06-Feb-2023", "2023-02-06", "6-February-2023", "6.2.2023",
              "2/6/23", "2023-02-30", "soon", " 2023-02-06", "2023-2-6", "0000-01-01", None, ""]
    feb6 = D(2023, 2, 6)
    assert apply(spark, C.clean_signup_date, values) == [feb6, feb6, feb6, feb6] + [None] * 10


def test_order_date(spark, ansi):
    values = ["06.02.2024", "06/02/2024", "13/2/2024", "2024-8-3", "2023-02-30", "31.04.2023",
              "2024/13/45", "6-Feb-2024", " 2024-01-05", "2024-01-05 10:00:00", "", "1.1.2022",
              "2024-01-05", None]
    assert apply(spark, C.clean_order_date, values) == [
        D(2024, 2, 6), D(2024, 6, 2), None, None, None, None, None, None, None, None, None,
        D(2022, 1, 1), D(2024, 1, 5), None]
