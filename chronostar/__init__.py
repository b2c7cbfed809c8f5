"""chronostar: a type-2 versioned warehouse of business establishments on Spark."""
