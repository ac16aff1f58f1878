"""Mid-month prediction and working-style segmentation models, trained on CRM records."""
