"""bazaar: a Spark-native analytics engine for online marketplace exports.

It cleans raw order, item, customer, product, seller, review, payment and
location tables, builds a star schema of five dimensions and two facts,
reconciles the star against its inputs and answers questions about realized
revenue, growth, mix, repeat buying, delivery, satisfaction and payments.
Everything is expressed as DataFrame transformations so Catalyst plans it
and the work scales out with the cluster.
"""

__version__ = "0.1.0"
