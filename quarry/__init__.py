"""quarry: Spark DataFrame operators for sales rankings, hockey league tables,
word statistics, geographic clustering and parent-child hierarchies.

Every operator is a plain function from DataFrames to a DataFrame; nothing is
collected to the driver except scalars that steer the iterative jobs (cluster
labels, radii, chain counts), k-means centres and the distinct seasons of a
streaming micro-batch.
"""

__version__ = "0.1.0"
