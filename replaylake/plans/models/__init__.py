"""Models trained on the site's tables. Each job publishes its predictions and evaluation metrics."""
