"""Sales warehouse and analytics for an online marketplace, built on PySpark."""
