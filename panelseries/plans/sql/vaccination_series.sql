SELECT country_region, date, people_fully_vaccinated_per_hundred FROM vaccination_reports
