"""emporia: a Spark-native ELT engine for an online marketplace.

Raw change feeds of orders, order lines, payments, reviews, customers,
products and sellers, plus daily BRL to USD exchange rates, flow through
three layers:

* bronze: typed staging views over the raw tables (``emporia.plans.bronze``);
* silver: one current row per key, kept up to date by keyed upserts
  (``emporia.plans.silver``);
* gold: order, customer, product and USD revenue marts
  (``emporia.plans.gold``), with reports and a data-quality suite.

Everything is written as DataFrame functions; I/O stays at the edges
(``emporia.sources``) and streams live in ``emporia.streaming``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
