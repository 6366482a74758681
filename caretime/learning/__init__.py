"""Models trained on schedules, agreements and agreement reasons."""
