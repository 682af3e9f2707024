"""The five analyses on made-up rows at the edges of their rules.

Recency of 90, 91, 180 and 181 days; second orders on day 90, on day 91, on the first order's day
and before signup; discounts of 10, 11, 20 and 21; subtotals just below and at free shipping; a
category without revenue; a mean on half a cent. The expected rows were worked out by hand.
"""

import csv
import io

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import customer_value, discounts, retention, seasonality, shipping
from cartwheel.schema import PURCHASES, SHOPPERS

CUSTOMERS = """\
customer_id,first_name,last_name,loyalty_tier,state,marketing_channel,signup_date,age
1,Ada,One,Silver,CA,Search,2025-01-01,34
2,Bo,Two,Gold,NY,Search,2025-01-15,
3,Cy,Three,Bronze,TX,Email,2025-01-20,51
4,Di,Four,Bronze,WA,Email,2025-08-01,27
5,Ed,Five,Gold,FL,Direct,2025-03-10,45
6,Fy,Six,,OR,,2025-03-11,
"""

ORDERS = """\
order_id,customer_id,order_date,product_category,quantity,unit_price,discount_percent,subtotal,shipping_cost,total_amount,order_status,shipping_method,payment_method
101,1,2025-01-01,Electronics,1,200.00,0,200.00,0.00,200.00,Completed,Standard,Credit Card
102,1,2025-04-01,Electronics,1,100.00,10,90.00,0.00,90.00,Returned,Standard,Apple Pay
103,1,2025-10-02,Books,3,25.00,,75.00,0.00,75.00,Completed,,Credit Card
104,2,2025-01-15,Electronics,1,74.99,0,74.99,5.00,79.99,Completed,Standard,Credit Card
105,2,2025-01-20,Books,2,25.00,20,40.00,8.00,48.00,Cancelled,Standard,Apple Pay
106,2,2025-04-16,Electronics,1,100.00,11,89.00,0.00,89.00,Completed,Next-Day,Apple Pay
107,2,2025-10-01,Books,1,20.00,0,20.00,4.00,24.00,Completed,,Credit Card
108,3,2025-01-20,Books,1,10.00,0,10.00,5.00,15.00,Completed,Standard,Credit Card
109,3,2025-01-20,Books,2,10.00,21,15.80,6.00,21.80,Returned,Standard,Credit Card
110,3,2025-07-04,Toys,1,0.00,0,0.00,5.00,5.00,Completed,Standard,Credit Card
111,4,2024-11-20,Books,1,30.00,0,30.00,5.00,35.00,Completed,Standard,Apple Pay
112,4,2025-07-03,Books,1,10.01,0,10.01,5.00,15.01,Completed,Standard,Apple Pay
113,5,2025-03-12,Electronics,1,400.00,25,300.00,0.00,300.00,Cancelled,Standard,Credit Card
114,99,2024-12-05,Electronics,2,250.00,0,500.00,0.00,500.00,Completed,Next-Day,Apple Pay
115,5,2025-03-13,Books,1,12.00,0,12.00,5.00,17.00,,Standard,Credit Card
"""

SEASONALITY = """\
product_category,order_month,gross_revenue,net_revenue,order_count,units_sold,avg_order_value,pct_of_avg_month,season_flag
Books,2024-11-01,30.00,30.00,1,1,35.00,0.75,Holiday
Books,2025-01-01,25.80,10.00,2,3,18.40,0.64,Non-Holiday
Books,2025-07-01,10.01,10.01,1,1,15.01,0.25,Non-Holiday
Books,2025-10-01,95.00,95.00,2,4,49.50,2.36,Non-Holiday
Electronics,2024-12-01,500.00,500.00,1,2,500.00,1.57,Holiday
Electronics,2025-01-01,274.99,274.99,2,2,140.00,0.86,Non-Holiday
Electronics,2025-04-01,179.00,89.00,2,2,89.50,0.56,Non-Holiday
Toys,2025-07-01,0.00,0.00,1,1,5.00,,Non-Holiday
"""

SEGMENTS = """\
customer_id,first_name,last_name,loyalty_tier,state,total_orders,lifetime_value,avg_order_value,last_order_date,days_since_last_order,spend_segment,lifecycle_status,tier_mismatch_flag
1,Ada,One,Silver,CA,3,365.00,121.67,2025-10-02,90,Top 25% (VIP),Active,Under-tiered VIP
2,Bo,Two,Gold,NY,3,192.99,64.33,2025-10-01,91,Top 25% (VIP),At Risk,Tier OK
4,Di,Four,Bronze,WA,2,50.01,25.01,2025-07-03,181,High Value,Churned,Tier OK
3,Cy,Three,Bronze,TX,3,41.80,13.93,2025-07-04,180,High Value,At Risk,Tier OK
5,Ed,Five,Gold,FL,0,0.00,,,,Mid Value,Never Purchased,Tier OK
6,Fy,Six,,OR,0,0.00,,,,Low/No Value,Never Purchased,Tier OK
"""

DISCOUNTS = """\
discount_bucket,order_count,avg_items_per_order,avg_order_value,return_rate_pct,cancel_rate_pct,total_subtotal_revenue
No Discount,10,1.30,96.60,0.00,0.00,932.00
Low (1-10%),1,1.00,90.00,100.00,0.00,90.00
Medium (11-20%),2,1.50,68.50,0.00,50.00,129.00
High (21%+),2,1.50,160.90,50.00,50.00,315.80
"""

SHIPPING = """\
shipping_method,payment_method,order_count,return_rate_pct,cancel_rate_pct,free_shipping_orders,est_subsidized_shipping_cost
Standard,Apple Pay,4,25.00,25.00,1,5.50
Standard,Credit Card,7,14.29,14.29,2,11.00
Next-Day,Apple Pay,2,0.00,0.00,2,
Unknown,Credit Card,2,0.00,0.00,1,4.00
"""

RETENTION = """\
cohort_month,marketing_channel,cohort_size,retained_customers,retention_rate_90d_pct
2025-01-01,Email,1,1,100.00
2025-01-01,Search,2,1,50.00
2025-03-01,,1,0,0.00
2025-03-01,Direct,1,0,0.00
2025-08-01,Email,1,1,100.00
"""


def _rows(text):
    return [{k: v or None for k, v in row.items()} for row in csv.DictReader(io.StringIO(text))]


def _table(spark, text, schema):
    rows = [tuple(r.get(f.name) for f in schema.fields) for r in _rows(text)]
    df = spark.createDataFrame(rows, ", ".join(f"{f.name} string" for f in schema.fields))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


ANALYSES = [
    (lambda c, o: seasonality.category_month_seasonality(o), SEASONALITY),
    (customer_value.customer_value_segments, SEGMENTS),
    (lambda c, o: discounts.discount_effectiveness(o), DISCOUNTS),
    (lambda c, o: shipping.shipping_payment_friction(o), SHIPPING),
    (retention.cohort_retention, RETENTION),
]


@pytest.mark.parametrize("analysis,expected", ANALYSES, ids=["seasonality", "segments", "discounts", "shipping", "retention"])
def test_edges(spark, analysis, expected):
    out = analysis(_table(spark, CUSTOMERS, SHOPPERS), _table(spark, ORDERS, PURCHASES))
    got = [{k: None if v is None else str(v) for k, v in r.asDict().items()} for r in out.collect()]
    assert got == _rows(expected)
