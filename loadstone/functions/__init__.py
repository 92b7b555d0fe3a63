"""Column expressions shared by the operators. None of them triggers a Spark job."""
