"""ETL jobs that stage source feeds, publish the warehouse and keep it up to date."""
