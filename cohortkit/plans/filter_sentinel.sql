-- Participants whose perceived screen time is exactly the -1.0 sentinel.
SELECT uuid, perceived_average_screen_time FROM study_participants WHERE perceived_average_screen_time = -1
