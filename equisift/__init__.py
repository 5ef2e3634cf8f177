"""equisift: a Spark-native equity screen.

The library turns stored exchange listings, raw price-bar deliveries, factor returns and
company fundamentals into a monthly list of stocks whose factor-model Sharpe ratio is above
a threshold and whose price sits below a model fair value.  Every step is a DataFrame
transformation, so the same code runs on a laptop session and on a cluster.
"""

from equisift.config import ScreenConfig

__all__ = ["ScreenConfig"]
