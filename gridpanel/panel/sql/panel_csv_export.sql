-- The exported panel holds exactly the rows of the panel.
SELECT * FROM hourly_panel
